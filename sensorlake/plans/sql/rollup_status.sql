SELECT channel_id, aggregation_type, count(DISTINCT period_start) AS periods,
    max(period_start) AS latest_period, max(imported_at) AS last_aggregated
FROM ${calendar_buckets}
WHERE aggregation_type <> 'WEEKLY' AND (imported_at IS NULL OR imported_at <= created_at + INTERVAL 7 DAY)
GROUP BY ALL
