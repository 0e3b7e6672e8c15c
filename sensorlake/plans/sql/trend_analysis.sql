WITH days AS (
    SELECT channel_id, field_number, created_at::DATE AS reading_date,
        ${rounded_mean}::DECIMAL(18, 6) AS daily_avg,
        min(value) AS daily_min, max(value) AS daily_max, count(*) AS reading_count
    FROM ${field_values}
    WHERE created_at >= TIMESTAMP '2025-02-10 18:00:00'
    GROUP BY ALL
)
SELECT *,
    (daily_avg::DECIMAL(19, 6) - lag(daily_avg) OVER by_date)::DECIMAL(19, 6) AS day_over_day_change,
    avg(daily_avg) OVER (by_date ROWS 6 PRECEDING) AS seven_day_ma,
    CASE sign(day_over_day_change) WHEN 1 THEN 'Increasing' WHEN -1 THEN 'Decreasing' ELSE 'Stable' END AS trend
FROM days
WINDOW by_date AS (PARTITION BY channel_id, field_number ORDER BY reading_date)
