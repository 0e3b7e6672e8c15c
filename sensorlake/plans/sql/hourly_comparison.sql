WITH cells AS (
    SELECT * FROM ${hourly_means} WHERE hour_start >= TIMESTAMP '2025-03-11 18:00:00'
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT hour_start) FROM cells)) AS period_start FROM panels
)
SELECT panel_id, period_start,
    slot1.field1 AS channel1_field1, slot2.field1 AS channel2_field1, slot3.field1 AS channel3_field1
FROM grid
LEFT JOIN cells slot1 ON slot1.channel_id = channel1_id AND slot1.hour_start = period_start
LEFT JOIN cells slot2 ON slot2.channel_id = channel2_id AND slot2.hour_start = period_start
LEFT JOIN cells slot3 ON slot3.channel_id = channel3_id AND slot3.hour_start = period_start
