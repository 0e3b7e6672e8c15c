WITH days AS (
    SELECT channel_id, floor(channels.latitude)::INT AS cell_lat, floor(channels.longitude)::INT AS cell_lon,
        readings.created_at::DATE AS reading_date,
        avg(CASE 'temperature'
            WHEN lower(trim(field1_name, ' ')) THEN field1
            WHEN lower(trim(field2_name, ' ')) THEN field2
            WHEN lower(trim(field3_name, ' ')) THEN field3
            WHEN lower(trim(field4_name, ' ')) THEN field4
            WHEN lower(trim(field5_name, ' ')) THEN field5
            WHEN lower(trim(field6_name, ' ')) THEN field6
            WHEN lower(trim(field7_name, ' ')) THEN field7
            WHEN lower(trim(field8_name, ' ')) THEN field8
        END) AS temperature
    FROM channels
    JOIN readings USING (channel_id)
    WHERE is_active AND channels.latitude IS NOT NULL AND channels.longitude IS NOT NULL
        AND (channels.latitude <> 0 OR channels.longitude <> 0)
    GROUP BY ALL
)
SELECT cell_lat, cell_lon, reading_date, count(*) AS channel_count,
    avg(temperature) AS avg_temperature, min(temperature) AS lowest, max(temperature) AS highest
FROM days
WHERE temperature IS NOT NULL
GROUP BY ALL
