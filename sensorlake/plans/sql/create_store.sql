SELECT 'channels' AS object_name, 'table' AS object_type, count(*) AS row_count FROM channels
UNION ALL SELECT 'readings', 'table', count(*) FROM readings
UNION ALL SELECT 'rollups', 'table', 0
UNION ALL SELECT 'quality', 'table', 0
UNION ALL SELECT 'latest_readings', 'view', count(*) FROM ${latest_readings}
UNION ALL SELECT 'channel_summary', 'view', count(*) FROM channels
UNION ALL SELECT 'channel_health', 'view', count(*) FROM channels WHERE is_active
UNION ALL SELECT 'daily_rollup_report', 'view', 0
UNION ALL SELECT 'cross_channel_comparison', 'view', 0
