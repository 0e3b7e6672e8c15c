SELECT *
FROM (
    SELECT channel_id, entry_id, created_at,
        unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS field_number,
        unnest([field1, field2, field3, field4, field5, field6, field7, field8]) AS value
    FROM readings
)
WHERE value IS NOT NULL
