WITH added AS ${new_entries}, loaded AS (
    SELECT channel_id, created_at, field1, field2, field3, field4 FROM readings
    UNION ALL
    SELECT channel_id, created_at, field1, field2, field3, field4 FROM added
), grown AS (
    SELECT channel_id, count(*) AS inserted FROM added GROUP BY ALL
), buckets AS (
    SELECT channel_id,
        count(DISTINCT date_trunc('hour', created_at))
            FILTER (created_at >= TIMESTAMP '2025-03-05 18:00:00' AND created_at < TIMESTAMP '2025-03-12 18:00:00')
            AS hourly_buckets,
        count(DISTINCT created_at::DATE)
            FILTER (created_at::DATE BETWEEN DATE '2025-03-05' AND DATE '2025-03-12') AS daily_buckets
    FROM loaded
    SEMI JOIN grown USING (channel_id)
    GROUP BY ALL
), today AS (
    SELECT grown.channel_id,
        count(created_at) AS total_readings,
        count(created_at) FILTER (coalesce(field1, field2, field3, field4) IS NULL) AS missing_readings,
        count(created_at) FILTER (field1 < 0 OR field2 < 0 OR field3 < 0 OR field4 < 0) AS out_of_range_readings
    FROM grown
    LEFT JOIN loaded ON loaded.channel_id = grown.channel_id AND created_at::DATE = DATE '2025-03-12'
    GROUP BY ALL
), scored AS (
    SELECT *, ${quality_score} AS quality_score
    FROM today
)
SELECT channel_id, synced, coalesce(inserted, 0) AS inserted, hourly_buckets, daily_buckets,
    total_readings, missing_readings, out_of_range_readings, quality_score
FROM (SELECT channel_id, bool_or(reject_reason IS NULL) AS synced FROM ${read_channel_info} GROUP BY ALL)
LEFT JOIN grown USING (channel_id)
LEFT JOIN buckets USING (channel_id)
LEFT JOIN scored USING (channel_id)
