SELECT channel_id, max(created_at) AS last_update
FROM readings
GROUP BY ALL
HAVING last_update < TIMESTAMP '2025-03-11 18:00:00'
