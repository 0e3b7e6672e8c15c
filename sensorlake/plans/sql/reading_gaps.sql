SELECT *, avg(gap_seconds) OVER (PARTITION BY channel_id) AS mean_gap_seconds
FROM (
    SELECT channel_id, entry_id, created_at,
        epoch(created_at - lag(created_at) OVER (PARTITION BY channel_id ORDER BY created_at, entry_id)) AS gap_seconds
    FROM readings
)
