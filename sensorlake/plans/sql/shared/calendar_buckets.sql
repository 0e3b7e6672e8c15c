SELECT *, period_start + width AS period_end
FROM (
    SELECT *, 'HOURLY' AS aggregation_type, date_trunc('hour', created_at) AS period_start, INTERVAL 1 HOUR AS width
    FROM readings
    UNION ALL
    SELECT *, 'DAILY', date_trunc('day', created_at)::TIMESTAMP, INTERVAL 1 DAY FROM readings
    UNION ALL
    SELECT *, 'WEEKLY', date_trunc('week', created_at)::TIMESTAMP, INTERVAL 7 DAY FROM readings
)
