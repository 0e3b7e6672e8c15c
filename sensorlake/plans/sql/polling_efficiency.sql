WITH totals AS (
    SELECT channel_id, sum(fetched) AS fetched, sum(inserted) AS inserted, sum(api_calls) AS api_calls,
        count(*) FILTER (inserted > 0) AS useful
    FROM ${distinct_log}
    GROUP BY ALL
), polled AS (
    SELECT *, last_update > (SELECT max(run_at) FROM run_log) - to_minutes(2 * poll_minutes) AS fresh
    FROM ${enabled_channels}
    LEFT JOIN totals USING (channel_id)
    LEFT JOIN (SELECT channel_id, max(created_at) AS last_update FROM readings GROUP BY ALL) USING (channel_id)
)
SELECT poll_minutes, count(*) AS channel_count, count(*) FILTER (fresh) / count(*) AS fresh_share,
    (sum(fetched) - sum(inserted)) / nullif(sum(fetched), 0) AS duplicate_rate,
    sum(useful) / nullif(sum(api_calls), 0) AS useful_call_rate,
    count(*) FILTER (useful > 0) / count(*) AS activity_rate,
    duplicate_rate < 0.2 AS duplicates_ok, useful_call_rate > 0.8 AS calls_ok, activity_rate > 0.9 AS activity_ok
FROM polled
GROUP BY poll_minutes
