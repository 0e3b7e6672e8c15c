SELECT channel_id, channel_name, period_start, period_end,
    avg(field1) AS field1_avg,
    min(field1) AS field1_min,
    max(field1) AS field1_max,
    avg(field2) AS field2_avg,
    min(field2) AS field2_min,
    max(field2) AS field2_max,
    count(*) AS reading_count
FROM ${calendar_buckets} buckets
JOIN channels USING (channel_id)
WHERE aggregation_type = 'DAILY' AND is_active
GROUP BY ALL
