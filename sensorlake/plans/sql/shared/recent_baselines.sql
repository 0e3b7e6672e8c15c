SELECT channel_id, field_number,
    ${rounded_mean} AS field_average,
    stddev_samp(value)::DECIMAL(24, 6) AS field_stddev
FROM ${field_values}
WHERE created_at >= TIMESTAMP '2025-02-10 18:00:00'
GROUP BY ALL
