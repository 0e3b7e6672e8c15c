SELECT channel_id, channel_name, description, is_active, count(entry_id) AS total_readings,
    min(readings.created_at) AS first_reading, max(readings.created_at) AS last_reading,
    date_diff('hour', min(readings.created_at), max(readings.created_at)) AS data_span_hours,
    count(DISTINCT readings.created_at::DATE) AS days_with_data
FROM channels
LEFT JOIN readings USING (channel_id)
GROUP BY ALL
