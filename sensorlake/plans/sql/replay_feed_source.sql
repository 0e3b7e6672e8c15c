WITH calls (origin, request_id, endpoint, channel_id, status, body) AS (
    SELECT 'poll', poll_id, 'info', channel_id, info_status, info_body FROM polls
    UNION SELECT 'poll', poll_id, 'feed', channel_id, feed_status, feed_body FROM polls
    UNION SELECT 'probe', probe_id, 'info', channel_id, info_status, info_body FROM probes
    UNION SELECT 'probe', probe_id, 'last', channel_id, last_status, last_body FROM probes
), judged AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN len(json_keys(body)) > 0 ELSE false END AS good
    FROM calls
    WHERE channel_id IN (SELECT channel_id FROM roster WHERE enabled)
)
SELECT origin, request_id, endpoint, channel_id, CASE WHEN good THEN body END AS body,
    CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error' WHEN NOT good THEN 'bad_body' END
        AS error
FROM judged
