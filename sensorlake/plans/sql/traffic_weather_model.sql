WITH hours AS ${hourly_means}, paired AS (
    SELECT pair_id, weather.field1 AS temperature, weather.field2 AS humidity, traffic.field1 AS density
    FROM channel_pairs
    JOIN hours weather ON weather.channel_id = weather_channel_id
    JOIN hours traffic ON traffic.channel_id = traffic_channel_id AND traffic.hour_start = weather.hour_start
    WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND density IS NOT NULL
), moments AS (
    SELECT pair_id, avg(temperature) AS t, avg(humidity) AS h, avg(density) AS d,
        var_pop(temperature) AS tt, var_pop(humidity) AS hh, covar_pop(temperature, humidity) AS th,
        covar_pop(temperature, density) AS td, covar_pop(humidity, density) AS hd
    FROM paired
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(temperature) < max(temperature) AND min(humidity) < max(humidity)
        AND abs(corr(temperature, humidity)) <= 0.999
), models AS (
    SELECT pair_id,
        (td * hh - hd * th) / (tt * hh - th * th) AS temperature_coef,
        (hd * tt - td * th) / (tt * hh - th * th) AS humidity_coef,
        d - temperature_coef * t - humidity_coef * h AS intercept
    FROM moments
)
SELECT pair_id, count(density) AS training_hours, intercept, temperature_coef, humidity_coef,
    sqrt(avg((density - intercept - temperature_coef * temperature - humidity_coef * humidity) ** 2)) AS rmse
FROM channel_pairs
LEFT JOIN paired USING (pair_id)
LEFT JOIN models USING (pair_id)
GROUP BY ALL
