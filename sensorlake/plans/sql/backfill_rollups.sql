WITH types (aggregation_type, unit, width) AS (
    VALUES ('HOURLY', 'hour', INTERVAL 1 HOUR), ('DAILY', 'day', INTERVAL 1 DAY), ('WEEKLY', 'week', INTERVAL 7 DAY)
), starts AS (
    SELECT channel_id, types.aggregation_type, width,
        unnest(range(
            coalesce(start_date, date_trunc(unit, called_at - INTERVAL 7 DAY)), coalesce(end_date, called_at), width
        )) AS period_start
    FROM rollup_calls
    JOIN types ON types.aggregation_type = upper(rollup_calls.aggregation_type)
    WHERE channel_id IN (SELECT channel_id FROM channels)
), buckets AS (
    SELECT DISTINCT channel_id, aggregation_type, period_start, period_start + width AS period_end FROM starts
)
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
FROM buckets
JOIN readings USING (channel_id)
WHERE created_at >= period_start AND created_at < period_end
GROUP BY ALL
