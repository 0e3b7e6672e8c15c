SELECT channel_id, channel_name, description, entry_id, newest.created_at, field1, field2, field3, field4,
    newest.latitude, newest.longitude,
    date_diff('minute', newest.created_at, TIMESTAMP '2025-03-12 18:00:00') AS minutes_since_update
FROM channels
LEFT JOIN (SELECT * FROM readings QUALIFY created_at = max(created_at) OVER (PARTITION BY channel_id)) newest
    USING (channel_id)
WHERE is_active
