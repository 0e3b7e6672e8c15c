SELECT channel_id, lag(entry_id) OVER by_id + 1 AS first_missing, entry_id - 1 AS last_missing,
    entry_id - lag(entry_id) OVER by_id - 1 AS missing_count,
    lag(created_at) OVER by_id AS before_time, created_at AS after_time
FROM readings
WINDOW by_id AS (PARTITION BY channel_id ORDER BY entry_id)
QUALIFY missing_count > 0
