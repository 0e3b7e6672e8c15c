SELECT channel_id, aggregation_type, period_start,
    count(DISTINCT date_trunc('hour', created_at)) AS hours_with_data,
    count(*) AS reading_count,
    avg(field1) AS field1_avg,
    min(field1) AS field1_min,
    max(field1) AS field1_max,
    stddev_samp(field1) AS field1_stddev
FROM ${calendar_buckets}
WHERE aggregation_type <> 'HOURLY'
GROUP BY ALL
