SELECT channel_id,
    (SELECT count(*) FROM readings WHERE channel_id = channels.channel_id) AS readings_rows,
    (
        SELECT count(DISTINCT (aggregation_type, period_start)) FROM ${calendar_buckets}
        WHERE channel_id = channels.channel_id
    ) AS rollups_rows,
    (SELECT count(*) FROM quality_calls WHERE channel_id = channels.channel_id) AS quality_rows
FROM channels
