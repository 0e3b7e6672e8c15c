SELECT panel_id, channel_id, channel_name, entry_id, field1 AS primary_metric, field2 AS secondary_metric,
    created_at, minutes_since_update AS minutes_ago
FROM (
    SELECT DISTINCT panel_id, unnest([channel1_id, channel2_id, channel3_id, channel4_id, channel5_id]) AS channel_id
    FROM panels
)
JOIN ${latest_readings} USING (channel_id)
