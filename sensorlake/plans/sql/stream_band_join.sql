SELECT pair_id, weather_entry_id, traffic_entry_id, weather_time, traffic_time, temperature, traffic_density
FROM ${band_matches}
WHERE both_live
