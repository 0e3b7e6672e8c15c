SELECT poll_id, run_at, channel_id, polled_at,
    poll_id IN (SELECT poll_id FROM ${read_channel_info} WHERE reject_reason IS NULL) AS valid_info,
    CASE WHEN feed_status = 200 AND json_valid(feed_body) THEN len(json_keys(feed_body)) > 0 ELSE false END AS good_feed
FROM (SELECT DISTINCT * FROM polls)
