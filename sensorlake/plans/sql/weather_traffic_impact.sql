SELECT pair_id, weather_condition, count(*) AS match_count,
    avg(traffic_density) AS avg_density, max(traffic_density) AS peak_density,
    avg(traffic_density) / nullif(any_value(overall), 0) AS relative_density
FROM (SELECT *, avg(traffic_density) OVER (PARTITION BY pair_id) AS overall FROM ${band_matches})
WHERE traffic_density IS NOT NULL
GROUP BY ALL
