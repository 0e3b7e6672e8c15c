WITH baselines AS (
    SELECT channel_id,
        ${rounded_mean} AS mean,
        stddev_samp(value)::DECIMAL(24, 6) AS deviation
    FROM (SELECT channel_id, created_at, field1 AS value FROM readings WHERE field1 IS NOT NULL)
    WHERE created_at >= TIMESTAMP '2025-02-03 18:00:00' AND created_at < TIMESTAMP '2025-03-05 18:00:00'
    GROUP BY ALL
)
SELECT channel_id, entry_id, created_at, field1 AS field_value, mean::DOUBLE AS field_average,
    deviation::DOUBLE AS field_stddev, abs(field1 - mean)::DOUBLE / deviation AS z_score
FROM readings
JOIN baselines USING (channel_id)
WHERE created_at >= TIMESTAMP '2025-03-05 18:00:00' AND deviation > 0 AND abs(field1 - mean) > 3 * deviation
