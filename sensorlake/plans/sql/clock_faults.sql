SELECT channel_id, CASE WHEN created_at < TIMESTAMP '2010-01-01' THEN 'reset' ELSE 'ahead' END AS fault,
    count(*) AS reading_count, min(created_at) AS first_reading, max(created_at) AS last_reading,
    max(imported_at) AS last_import
FROM readings
WHERE created_at < TIMESTAMP '2010-01-01' OR created_at > imported_at + INTERVAL 5 MINUTE
GROUP BY ALL
