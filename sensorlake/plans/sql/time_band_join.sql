SELECT pair_id, weather_entry_id, traffic_entry_id, weather_time, temperature, humidity, traffic_density,
    weather_condition
FROM ${band_matches}
WHERE weather_time >= TIMESTAMP '2025-03-05 18:00:00'
