WITH cells AS (
    SELECT channel_id, channel_name, readings.created_at::DATE::TIMESTAMP AS day, avg(field1) AS field1
    FROM readings
    JOIN channels USING (channel_id)
    WHERE is_active AND day >= TIMESTAMP '2025-03-05 18:00:00'
    GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT day) FROM cells)) AS period_start FROM panels
)
SELECT panel_id, period_start,
    slot1.channel_name AS channel1_name, slot1.field1 AS channel1_field1,
    slot2.channel_name AS channel2_name, slot2.field1 AS channel2_field1,
    slot3.channel_name AS channel3_name, slot3.field1 AS channel3_field1,
    slot4.channel_name AS channel4_name, slot4.field1 AS channel4_field1,
    slot5.channel_name AS channel5_name, slot5.field1 AS channel5_field1
FROM grid
LEFT JOIN cells slot1 ON slot1.channel_id = channel1_id AND slot1.day = period_start
LEFT JOIN cells slot2 ON slot2.channel_id = channel2_id AND slot2.day = period_start
LEFT JOIN cells slot3 ON slot3.channel_id = channel3_id AND slot3.day = period_start
LEFT JOIN cells slot4 ON slot4.channel_id = channel4_id AND slot4.day = period_start
LEFT JOIN cells slot5 ON slot5.channel_id = channel5_id AND slot5.day = period_start
