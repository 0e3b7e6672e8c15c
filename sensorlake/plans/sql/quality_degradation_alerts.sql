WITH checks AS (
    SELECT call_id, channel_id, called_at, quality_score,
        count(*) FILTER (quality_score >= 70) OVER (PARTITION BY channel_id ORDER BY called_at, call_id) AS good_so_far
    FROM ${log_quality_checks} scored
    JOIN quality_calls USING (call_id, channel_id)
)
SELECT * EXCLUDE (good_so_far),
    row_number() OVER (PARTITION BY channel_id, good_so_far ORDER BY called_at, call_id) AS streak
FROM checks
WHERE quality_score < 70
QUALIFY streak >= 3
