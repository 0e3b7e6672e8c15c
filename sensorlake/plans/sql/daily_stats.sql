SELECT channel_id, created_at::DATE AS reading_date,
    avg(field1) AS field1_avg,
    min(field1) AS field1_min,
    max(field1) AS field1_max,
    stddev_samp(field1) AS field1_stddev
FROM readings
WHERE created_at >= TIMESTAMP '2024-01-01'
GROUP BY ALL
