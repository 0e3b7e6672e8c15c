SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS channel_runs, count(*) FILTER (NOT success) AS failed_runs,
    sum(api_calls)::BIGINT AS api_calls, sum(api_errors)::BIGINT AS api_errors,
    sum(fetched)::BIGINT AS fetched, sum(inserted)::BIGINT AS inserted,
    sum(fetched - inserted - rejected)::BIGINT AS duplicates_skipped
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, run_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ${distinct_log}
)
GROUP BY ALL
