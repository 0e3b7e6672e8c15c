WITH volume AS (
    SELECT channel_id, max(created_at) AS last_reading,
        date_diff('minute', max(created_at), TIMESTAMP '2025-03-12 18:00:00') AS minutes_since_update,
        count(*) FILTER (created_at >= TIMESTAMP '2025-03-11 18:00:00') AS readings_last_24_hours
    FROM readings
    GROUP BY ALL
), scores AS (
    SELECT channel_id, avg(quality_score) AS quality_score
    FROM ${log_quality_checks}
    WHERE check_date >= TIMESTAMP '2025-03-05 18:00:00'
    GROUP BY ALL
)
SELECT channel_id, channel_name, last_reading, minutes_since_update, readings_last_24_hours, quality_score,
    CASE
        WHEN last_reading < TIMESTAMP '2025-03-11 18:00:00' THEN 'STALE'
        WHEN readings_last_24_hours < 10 THEN 'LOW_VOLUME'
        WHEN quality_score < 50 THEN 'POOR_QUALITY'
        WHEN quality_score >= 80 THEN 'HEALTHY'
        ELSE 'FAIR'
    END AS health_status
FROM channels
LEFT JOIN volume USING (channel_id)
LEFT JOIN scores USING (channel_id)
WHERE is_active
