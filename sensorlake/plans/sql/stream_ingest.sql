SELECT channel_id, entry_id, created_at, field1, field2, field3, field4, field5, field6, field7, field8,
    latitude, longitude, elevation, status, polled_at AS imported_at
FROM ${new_entries}
WHERE channel_id IN (SELECT channel_id FROM roster WHERE enabled)
