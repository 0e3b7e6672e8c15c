SELECT *
FROM ${typed_entries} entries
ANTI JOIN readings USING (channel_id, entry_id)
WHERE reject_reason IS NULL AND poll_id IN (SELECT poll_id FROM ${read_channel_info} WHERE reject_reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY channel_id, entry_id ORDER BY polled_at, poll_id, position) = 1
