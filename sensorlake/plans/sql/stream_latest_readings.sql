SELECT channel_id, entry_id, created_at, field1, field2, field3, field4,
    count(*) OVER (PARTITION BY channel_id) AS total_readings
FROM readings
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY created_at DESC, entry_id DESC) = 1
