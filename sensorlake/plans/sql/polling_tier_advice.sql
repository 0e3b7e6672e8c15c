WITH gaps AS (
    SELECT channel_id, epoch(created_at - lag(created_at) OVER (PARTITION BY channel_id ORDER BY created_at)) AS gap
    FROM (SELECT DISTINCT channel_id, created_at FROM readings WHERE created_at >= TIMESTAMP '2025-02-10 18:00:00')
)
SELECT channel_id, poll_minutes AS current_minutes, median_gap_seconds,
    CASE
        WHEN median_gap_seconds <= 60 THEN 5
        WHEN median_gap_seconds <= 900 THEN 15
        WHEN median_gap_seconds <= 3600 THEN 60
        ELSE 1440
    END AS advised_minutes,
    2 * 1440 // advised_minutes AS calls_per_day
FROM ${enabled_channels}
LEFT JOIN (SELECT channel_id, median(gap) AS median_gap_seconds FROM gaps GROUP BY ALL) USING (channel_id)
