SELECT channel_id, row_number() OVER (ORDER BY total_readings DESC, channel_id) AS place,
    * EXCLUDE (channel_id, description, is_active)
FROM ${channel_summary}
