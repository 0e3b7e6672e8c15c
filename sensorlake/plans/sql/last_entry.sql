SELECT channel_id, entry_id, created_at, field1, field2, field3, field4, field5, field6, field7, field8,
    latitude, longitude, elevation, status
FROM ${typed_entries}
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY channel_id ORDER BY created_at DESC, entry_id DESC, polled_at, poll_id, position
) = 1
