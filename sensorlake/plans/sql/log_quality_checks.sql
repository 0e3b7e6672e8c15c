SELECT call_id, calls.channel_id, calls.check_date, coalesce(total_readings, 0) AS total_readings,
    coalesce(missing_readings, 0) AS missing_readings, coalesce(out_of_range_readings, 0) AS out_of_range_readings,
    0::BIGINT AS anomalies_detected, coalesce(quality_score, 0)::DECIMAL(5, 2) AS quality_score
FROM (SELECT * REPLACE (coalesce(check_date, called_at::DATE::TIMESTAMP) AS check_date) FROM quality_calls) calls
LEFT JOIN ${daily_scores} days ON days.channel_id = calls.channel_id AND days.check_date = calls.check_date::DATE
WHERE calls.channel_id IN (SELECT channel_id FROM channels)
