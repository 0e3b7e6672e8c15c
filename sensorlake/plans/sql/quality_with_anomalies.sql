WITH anomalous AS (
    SELECT DISTINCT channel_id, entry_id, true AS is_anomalous
    FROM ${field_values} measured
    JOIN ${recent_baselines} baselines USING (channel_id, field_number)
    WHERE field_number <= 4 AND abs(value - field_average) > 3 * field_stddev
), counts AS (
    SELECT channel_id, created_at::DATE AS check_date,
        count(created_at) AS total_readings,
        count(created_at) FILTER (coalesce(field1, field2, field3, field4) IS NULL) AS missing_readings,
        count(created_at) FILTER (field1 < 0 OR field2 < 0 OR field3 < 0 OR field4 < 0) AS out_of_range_readings,
        count(is_anomalous) AS anomalies_detected
    FROM readings
    LEFT JOIN anomalous USING (channel_id, entry_id)
    WHERE created_at >= TIMESTAMP '2025-02-10 18:00:00'
    GROUP BY ALL
)
SELECT *,
    (coalesce((200 * (100 * total_readings - 30 * missing_readings - 40 * out_of_range_readings
        - 30 * anomalies_detected) + total_readings)
        // nullif(2 * total_readings, 0), 0)::BIGINT * 0.01)::DECIMAL(5, 2) AS quality_score
FROM counts
