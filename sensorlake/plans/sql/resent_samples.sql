SELECT channel_id, min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id, created_at, count(*) AS copies
FROM readings
GROUP BY channel_id, created_at, field1, field2, field3, field4, field5, field6, field7, field8,
    latitude, longitude, elevation, status
HAVING copies > 1
