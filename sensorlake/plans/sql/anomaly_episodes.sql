WITH measured AS (
    SELECT channel_id, entry_id, created_at, field1 AS value
    FROM readings
    WHERE field1 IS NOT NULL AND created_at >= TIMESTAMP '2025-02-26 18:00:00'
), baselines AS (
    SELECT channel_id,
        ${rounded_mean} AS mean,
        stddev_samp(value)::DECIMAL(24, 6) AS deviation
    FROM measured
    GROUP BY ALL
), marked AS (
    SELECT *, abs(value - mean) > 2.5 * deviation AS anomalous,
        count(*) FILTER (NOT anomalous) OVER (PARTITION BY channel_id ORDER BY created_at, entry_id) AS normal_so_far
    FROM measured
    JOIN baselines USING (channel_id)
    WHERE deviation > 0
)
SELECT channel_id, first(entry_id ORDER BY created_at, entry_id) AS first_entry_id,
    min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS reading_count,
    max(abs(value - mean)::DOUBLE / deviation) AS peak_z_score
FROM marked
WHERE anomalous
GROUP BY channel_id, normal_so_far
