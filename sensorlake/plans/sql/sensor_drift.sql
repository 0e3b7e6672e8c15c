SELECT channel_id, field_number, count(*) AS value_count,
    regr_slope(value, days) AS slope_per_day, regr_intercept(value, days) AS fitted_now
FROM (SELECT *, epoch(created_at - TIMESTAMP '2025-03-12 18:00:00') / 86400 AS days FROM ${field_values})
WHERE created_at >= TIMESTAMP '2025-02-10 18:00:00'
GROUP BY ALL
HAVING count(*) >= 30 AND max(created_at) >= min(created_at) + INTERVAL 1 DAY
