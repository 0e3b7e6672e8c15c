WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY reading_date) AS step
    FROM (
        SELECT channel_id, created_at::DATE AS reading_date, avg(field1) AS daily_avg
        FROM readings
        WHERE field1 IS NOT NULL
        GROUP BY ALL
    )
), smoothed AS (
    SELECT *, daily_avg AS level, 0::DOUBLE AS slope FROM days WHERE step = 1
    UNION ALL
    SELECT days.*, 0.5 * days.daily_avg + 0.5 * (level + slope) AS next_level, 0.3 * (next_level - level) + 0.7 * slope
    FROM smoothed
    JOIN days ON days.channel_id = smoothed.channel_id AND days.step = smoothed.step + 1
)
SELECT channel_id, reading_date, daily_avg, level, level + slope AS next_forecast FROM smoothed
