SELECT channel_id, hour(created_at)::INT AS hour_of_day, count(*) AS activity_count, avg(field1) AS avg_value
FROM readings
WHERE created_at >= TIMESTAMP '2025-03-05 18:00:00'
GROUP BY ALL
