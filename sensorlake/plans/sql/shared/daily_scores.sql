SELECT *,
    ${quality_score} AS quality_score
FROM (
    SELECT channel_id, created_at::DATE AS check_date,
        count(created_at) AS total_readings,
        count(created_at) FILTER (coalesce(field1, field2, field3, field4) IS NULL) AS missing_readings,
        count(created_at) FILTER (field1 < 0 OR field2 < 0 OR field3 < 0 OR field4 < 0) AS out_of_range_readings
    FROM readings
    GROUP BY ALL
)
