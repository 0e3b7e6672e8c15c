SELECT channel_id, channel_name, period_start, aggregation_type,
    avg(field1) AS field1_avg,
    min(field1) AS field1_min,
    max(field1) AS field1_max,
    count(*) AS reading_count
FROM ${calendar_buckets} buckets
JOIN channels USING (channel_id)
WHERE aggregation_type = 'WEEKLY' AND period_start >= TIMESTAMP '2025-02-12 18:00:00'
GROUP BY ALL
