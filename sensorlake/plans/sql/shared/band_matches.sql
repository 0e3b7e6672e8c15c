SELECT pair_id, weather.entry_id AS weather_entry_id, traffic.entry_id AS traffic_entry_id,
    weather.created_at AS weather_time, traffic.created_at AS traffic_time,
    weather.field1 AS temperature, weather.field2 AS humidity, traffic.field1 AS traffic_density,
    CASE WHEN temperature < 32 THEN 'Freezing' WHEN temperature < 50 THEN 'Cold' ELSE 'Normal' END AS weather_condition,
    weather.imported_at BETWEEN weather_time AND weather_time + INTERVAL 2 HOUR
        AND traffic.imported_at BETWEEN traffic_time AND traffic_time + INTERVAL 2 HOUR AS both_live
FROM channel_pairs
JOIN readings weather ON weather.channel_id = weather_channel_id
JOIN readings traffic ON traffic.channel_id = traffic_channel_id
WHERE abs(epoch_us(traffic.created_at) - epoch_us(weather.created_at)) <= 5 * 60 * 1000000
