SELECT date_trunc('month', created_at)::DATE AS month_start, count(*) AS reading_count,
    count(DISTINCT channel_id) AS channel_count, min(created_at) AS first_reading, max(created_at) AS last_reading
FROM readings
GROUP BY ALL
