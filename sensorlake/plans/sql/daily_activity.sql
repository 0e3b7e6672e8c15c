SELECT channel_id, created_at::DATE AS reading_date, count(*) AS reading_count,
    count(DISTINCT field1) AS distinct_values
FROM readings
WHERE created_at >= TIMESTAMP '2025-02-10 18:00:00'
GROUP BY ALL
