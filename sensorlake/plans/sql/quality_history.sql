WITH checks AS (
    SELECT DISTINCT channel_id, imported_at AS checked_at, imported_at::DATE AS check_date
    FROM readings
    WHERE imported_at >= TIMESTAMP '2025-03-06'
), counts AS (
    SELECT checks.*,
        count(created_at) AS total_readings,
        count(created_at) FILTER (coalesce(field1, field2, field3, field4) IS NULL) AS missing_readings,
        count(created_at) FILTER (field1 < 0 OR field2 < 0 OR field3 < 0 OR field4 < 0) AS out_of_range_readings
    FROM checks
    LEFT JOIN readings ON readings.channel_id = checks.channel_id AND created_at::DATE = check_date
        AND coalesce(imported_at, '-infinity') <= checked_at
    GROUP BY ALL
)
SELECT * EXCLUDE (out_of_range_readings),
    ${quality_score} AS quality_score
FROM counts
