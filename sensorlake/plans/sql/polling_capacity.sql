WITH intervals AS (
    SELECT channel_id, poll_minutes, time_bucket(to_minutes(poll_minutes), created_at), count(entry_id) AS readings
    FROM ${enabled_channels}
    LEFT JOIN (
        SELECT *
        FROM readings
        WHERE created_at >= TIMESTAMP '2025-03-05 18:00:00' AND created_at < TIMESTAMP '2025-03-12 18:00:00'
    ) USING (channel_id)
    GROUP BY ALL
)
SELECT poll_minutes, count(DISTINCT channel_id) AS channel_count,
    channel_count * 2 * 1440 / poll_minutes AS calls_per_day, calls_per_day / 86400 AS budget_share,
    sum(readings) / 7 AS readings_per_day, max(readings) AS peak_readings_per_poll,
    count(DISTINCT channel_id) FILTER (readings > 100) AS overflowing_channels
FROM intervals
GROUP BY poll_minutes
