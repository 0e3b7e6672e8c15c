SELECT call_id, rollups.*
FROM rollup_calls calls
JOIN (
    SELECT channel_id, aggregation_type, period_start, count(*) AS reading_count, avg(field1) AS field1_avg,
        min(field1) AS field1_min, max(field1) AS field1_max, stddev_samp(field1) AS field1_stddev
    FROM ${calendar_buckets}
    GROUP BY ALL
) rollups ON rollups.channel_id = calls.channel_id AND rollups.aggregation_type = upper(calls.aggregation_type)
WHERE (period_start >= start_date) IS NOT false AND (period_start < end_date) IS NOT false
