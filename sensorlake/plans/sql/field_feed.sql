SELECT channel_id, entry_id,
    (row_number() OVER (PARTITION BY channel_id ORDER BY created_at DESC, entry_id DESC))::INT AS recency,
    created_at, field1 AS field_value
FROM readings
QUALIFY recency <= 100
