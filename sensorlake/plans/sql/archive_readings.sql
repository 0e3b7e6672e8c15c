SELECT CASE WHEN created_at < TIMESTAMP '2024-03-12 18:00:00' THEN 'archive' ELSE 'live' END AS store, channel_id,
    count(*) AS reading_count, min(created_at) AS first_reading, max(created_at) AS last_reading,
    sum(field1)::DECIMAL(28, 6) AS field1_sum
FROM readings
GROUP BY ALL
