SELECT channel_id, channel_name, count(entry_id) AS reading_count,
    min(readings.created_at) AS first_reading, max(readings.created_at) AS last_reading,
    sum(field1)::DECIMAL(28, 6) AS field1_sum
FROM channels
LEFT JOIN readings USING (channel_id)
GROUP BY ALL
