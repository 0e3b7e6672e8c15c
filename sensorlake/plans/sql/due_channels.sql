SELECT run_at, channel_id, poll_minutes
FROM range(TIMESTAMP '2025-03-12 18:00', TIMESTAMP '2025-03-13 18:00', INTERVAL 5 MINUTE) runs(run_at), (
    SELECT channel_id, min(IF(poll_minutes >= 1, poll_minutes, 15)) AS poll_minutes FROM roster WHERE enabled GROUP BY ALL
)
WHERE ((hour(run_at) + 22) % 24 * 60 + minute(run_at)) % poll_minutes = 0
