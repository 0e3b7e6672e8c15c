SELECT poll_id, position,
    channel_id, entry_id, created_at, field1, field2, field3, field4, field5, field6, field7, field8,
    latitude, longitude, elevation, status
FROM ${typed_entries}
WHERE reject_reason IS NULL
