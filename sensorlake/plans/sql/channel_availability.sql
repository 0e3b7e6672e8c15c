WITH points AS (
    SELECT channel_id, created_at AS time, date_trunc('hour', created_at) AS hour_start
    FROM readings
    WHERE created_at >= TIMESTAMP '2025-03-05 18:00:00' AND created_at < TIMESTAMP '2025-03-12 18:00:00'
        AND coalesce(field1, field2, field3, field4, field5, field6, field7, field8) IS NOT NULL
    UNION ALL
    SELECT channel_id, unnest([TIMESTAMP '2025-03-05 18:00:00', TIMESTAMP '2025-03-12 18:00:00']), NULL FROM channels
)
SELECT channel_id, count(DISTINCT hour_start) AS hours_with_data, count(DISTINCT hour_start) / 168 AS availability,
    max(silence) AS longest_silence_seconds
FROM (SELECT *, epoch(time - lag(time) OVER (PARTITION BY channel_id ORDER BY time)) AS silence FROM points)
WHERE channel_id IN (SELECT channel_id FROM channels WHERE is_active)
GROUP BY ALL
