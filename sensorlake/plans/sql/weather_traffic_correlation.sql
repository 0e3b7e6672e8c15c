WITH hours AS (
    SELECT * FROM ${hourly_means} WHERE field1 IS NOT NULL
), lags AS (
    SELECT *, unnest([0, 1, 2, 3]) AS lag_hours FROM channel_pairs
), paired AS (
    SELECT pair_id, lag_hours, weather.field1 AS temperature, traffic.field1 AS density
    FROM lags
    JOIN hours weather ON weather.channel_id = weather_channel_id
    JOIN hours traffic
        ON traffic.channel_id = traffic_channel_id AND traffic.hour_start = weather.hour_start + to_hours(lag_hours)
)
SELECT pair_id, lag_hours, count(density) AS paired_hours,
    CASE WHEN count(density) >= 3 AND min(temperature) < max(temperature) AND min(density) < max(density)
        THEN corr(temperature, density) END AS correlation
FROM lags
LEFT JOIN paired USING (pair_id, lag_hours)
GROUP BY ALL
