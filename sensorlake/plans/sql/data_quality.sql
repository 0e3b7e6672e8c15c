SELECT channel_id, check_date, coalesce(total_readings, 0) AS total_readings,
    coalesce(missing_readings, 0) AS missing_readings, coalesce(out_of_range_readings, 0) AS out_of_range_readings,
    0::BIGINT AS anomalies_detected, coalesce(quality_score, 0)::DECIMAL(5, 2) AS quality_score
FROM (SELECT channel_id, DATE '2025-03-06' + unnest(range(7))::INT AS check_date FROM channels)
LEFT JOIN ${daily_scores} USING (channel_id, check_date)
