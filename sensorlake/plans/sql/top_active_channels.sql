SELECT (row_number() OVER (ORDER BY last_update DESC, channel_id))::INT AS place,
    channel_id, channel_name, last_update, age_hours
FROM ${channel_activity}
WHERE state = 'active'
QUALIFY place <= 10
