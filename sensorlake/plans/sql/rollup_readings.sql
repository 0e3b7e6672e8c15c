SELECT channel_id, aggregation_type, period_start, period_end,
    avg(field1) AS field1_avg,
    min(field1) AS field1_min,
    max(field1) AS field1_max,
    stddev_samp(field1) AS field1_stddev,
    avg(field2) AS field2_avg,
    min(field2) AS field2_min,
    max(field2) AS field2_max,
    stddev_samp(field2) AS field2_stddev,
    avg(field3) AS field3_avg,
    min(field3) AS field3_min,
    max(field3) AS field3_max,
    stddev_samp(field3) AS field3_stddev,
    avg(field4) AS field4_avg,
    min(field4) AS field4_min,
    max(field4) AS field4_max,
    stddev_samp(field4) AS field4_stddev,
    count(*) AS reading_count
FROM ${calendar_buckets}
WHERE period_start >= TIMESTAMP '2024-01-01' AND period_start < TIMESTAMP '2025-03-12 18:00:00'
GROUP BY ALL
