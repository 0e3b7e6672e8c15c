SELECT * EXCLUDE (reading_id) FROM readings
UNION ALL
SELECT channel_id, entry_id, created_at, field1, field2, field3, field4, field5, field6, field7, field8,
    latitude, longitude, elevation, status, TIMESTAMP '2025-03-12 18:00:00'
FROM ${typed_entries} entries
ANTI JOIN readings USING (channel_id, entry_id)
WHERE reject_reason IS NULL AND channel_id IN (SELECT channel_id FROM channels)
QUALIFY row_number() OVER (PARTITION BY channel_id, entry_id ORDER BY polled_at, poll_id, position) = 1
