SELECT channel_id, date_trunc('hour', created_at) AS hour_start,
    CASE WHEN min(field1) = max(field1) THEN min(field1)::DOUBLE ELSE avg(field1) END AS field1,
    CASE WHEN min(field2) = max(field2) THEN min(field2)::DOUBLE ELSE avg(field2) END AS field2
FROM readings
GROUP BY ALL
