SELECT channel_id, channel_name, avg(field1) AS avg_value, min(field1) AS min_value, max(field1) AS max_value,
    stddev_samp(field1) AS std_deviation, count(*) AS reading_count
FROM (SELECT * FROM readings WHERE field1 IS NOT NULL AND created_at >= TIMESTAMP '2025-03-05 18:00:00')
JOIN channels USING (channel_id)
GROUP BY ALL
