WITH steps AS (
    SELECT channel_id, created_at,
        created_at > lag(created_at) OVER (PARTITION BY channel_id ORDER BY created_at) + INTERVAL 1 DAY AS begins
    FROM readings
)
SELECT channel_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS reading_count
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY channel_id ORDER BY created_at) AS session FROM steps)
GROUP BY channel_id, session
