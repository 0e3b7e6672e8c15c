SELECT run_at,
    epoch(max(finished_at) - run_at) AS duration_seconds, duration_seconds < 720 AS duration_ok,
    sum(api_errors) / nullif(sum(api_calls), 0) AS api_error_rate, api_error_rate < 0.01 AS errors_ok,
    count(*) FILTER (success) / count(*) AS success_rate, success_rate > 0.95 AS success_ok
FROM ${distinct_log}
GROUP BY run_at
