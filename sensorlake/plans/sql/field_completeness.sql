SELECT channel_id, channel_name, count(entry_id) AS total_readings,
    count(field1) AS valid_field1, count(field2) AS valid_field2,
    100 * count(field1) / count(*) AS field1_completeness
FROM channels
LEFT JOIN (SELECT * FROM readings WHERE created_at >= TIMESTAMP '2025-03-05 18:00:00') USING (channel_id)
WHERE is_active
GROUP BY ALL
