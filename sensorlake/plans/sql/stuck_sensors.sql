SELECT channel_id, field_number, first(entry_id ORDER BY created_at, entry_id) AS first_entry_id,
    min(created_at) AS started_at, max(created_at) AS ended_at, value AS stuck_value, count(*) AS reading_count
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY channel_id, field_number ORDER BY created_at, entry_id)
            - row_number() OVER (PARTITION BY channel_id, field_number, value ORDER BY created_at, entry_id) AS run
    FROM ${field_values}
)
GROUP BY channel_id, field_number, value, run
HAVING count(*) >= 12
