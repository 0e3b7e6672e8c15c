WITH latest AS (
    SELECT *
    FROM ${read_channel_info} info
    JOIN (SELECT DISTINCT poll_id, polled_at FROM polls) USING (poll_id)
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT * FROM channels ANTI JOIN latest USING (channel_id)
UNION ALL
SELECT latest.* EXCLUDE (poll_id, polled_at, reject_reason),
    CASE WHEN channels.channel_id IS NULL THEN TIMESTAMP '2025-03-12 18:00:00' ELSE channels.created_at END,
    TIMESTAMP '2025-03-12 18:00:00',
    CASE WHEN channels.channel_id IS NULL THEN true ELSE channels.is_active END
FROM latest
LEFT JOIN channels ON channels.channel_id = latest.channel_id
