WITH hours AS (
    SELECT channel_id, CASE WHEN isodow(created_at) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
        hour(created_at)::INT AS hour_of_day,
        ${rounded_mean}::DECIMAL(18, 6) AS avg_density,
        count(*) AS observations
    FROM (SELECT channel_id, created_at, field1 AS value FROM readings WHERE field1 IS NOT NULL)
    WHERE created_at >= TIMESTAMP '2025-02-10 18:00:00'
        AND channel_id IN (SELECT traffic_channel_id FROM channel_pairs)
    GROUP BY ALL
)
SELECT channel_id, day_type,
    (row_number() OVER (PARTITION BY channel_id, day_type ORDER BY avg_density DESC, hour_of_day))::INT AS place,
    hour_of_day, avg_density, observations
FROM hours
QUALIFY place <= 3
