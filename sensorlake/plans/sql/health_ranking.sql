SELECT channel_id, row_number() OVER (ORDER BY status_rank, channel_id) AS place,
    channel_name, health_status, status_rank
FROM (
    SELECT *, list_position(['HEALTHY', 'FAIR', 'LOW_VOLUME', 'POOR_QUALITY', 'STALE'], health_status) AS status_rank
    FROM ${channel_health}
)
