SELECT poll_id, position, channel_id, entry_id, coalesce(reject_reason, 'unknown_channel') AS reject_reason
FROM ${typed_entries} entries
WHERE entries.reject_reason IS NOT NULL OR channel_id NOT IN (SELECT channel_id FROM channels)
