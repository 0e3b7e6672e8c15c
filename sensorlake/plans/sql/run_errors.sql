SELECT run_at, log_id, channel_id, error_text, coalesce(finished_at, run_at) AS error_at
FROM ${distinct_log}
WHERE error_text IS NOT NULL
