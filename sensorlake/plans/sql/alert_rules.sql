WITH totals AS (
    SELECT channel_id, max(run_at) FILTER (success) AS last_success_at, sum(api_errors) AS api_errors,
        sum(api_calls) AS api_calls, list(inserted ORDER BY run_at DESC, log_id DESC)[:6] AS last_inserts
    FROM ${distinct_log}
    GROUP BY ALL
)
SELECT channel_id, 'no_recent_success' AS rule, 'critical' AS severity, last_success_at
FROM totals
WHERE last_success_at IS NULL OR last_success_at < TIMESTAMP '2025-03-12 16:00:00'
UNION ALL
SELECT channel_id, 'high_api_error_rate', 'warning', last_success_at FROM totals WHERE 10 * api_errors > api_calls
UNION ALL
SELECT channel_id, 'no_new_data', 'info', last_success_at FROM totals WHERE last_inserts = [0, 0, 0, 0, 0, 0]
