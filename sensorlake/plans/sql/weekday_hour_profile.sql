SELECT channel_id, (dayofweek(created_at) + 1)::INT AS day_of_week, hour(created_at)::INT AS hour_of_day,
    avg(field1) AS avg_value, max(field1) AS peak_value, count(*) AS observations
FROM readings
WHERE field1 IS NOT NULL AND created_at >= TIMESTAMP '2025-02-10 18:00:00'
GROUP BY ALL
