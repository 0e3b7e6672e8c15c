SELECT DISTINCT log_id, run_at, channel_id, finished_at, success, error_text,
    coalesce(api_calls, 0) AS api_calls, coalesce(api_errors, 0) AS api_errors,
    coalesce(fetched, 0) AS fetched, coalesce(inserted, 0) AS inserted, coalesce(rejected, 0) AS rejected
FROM run_log
