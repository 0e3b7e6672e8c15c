SELECT run_at, count(*) AS total_channels,
    count(*) FILTER (success) AS channels_processed, count(*) FILTER (NOT success) AS channels_failed,
    coalesce(sum(inserted) FILTER (success), 0)::BIGINT AS total_records,
    count(error_text) AS error_count, bool_and(success) AS all_succeeded
FROM ${distinct_log}
GROUP BY ALL
