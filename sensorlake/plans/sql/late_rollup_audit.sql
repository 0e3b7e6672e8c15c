SELECT channel_id, created_at::DATE AS reading_date, count(*) AS total_readings,
    count(*) FILTER (late) AS late_readings, max(epoch(imported_at - created_at)) / 3600 AS max_delay_hours,
    avg(field1) FILTER (late IS NOT true) AS rolled_avg, avg(field1) AS true_avg
FROM (SELECT *, imported_at > created_at + INTERVAL 7 DAY AS late FROM readings)
GROUP BY ALL
HAVING late_readings > 0
