SELECT channel_id, field_number, entry_id, created_at, value AS field_value,
    field_average::DOUBLE AS field_average, field_stddev::DOUBLE AS field_stddev,
    abs(value - baselines.field_average)::DOUBLE / nullif(baselines.field_stddev, 0) AS z_score
FROM ${field_values} measured
JOIN ${recent_baselines} baselines USING (channel_id, field_number)
WHERE created_at >= TIMESTAMP '2025-02-10 18:00:00'
    AND abs(value - baselines.field_average) > 3 * baselines.field_stddev
