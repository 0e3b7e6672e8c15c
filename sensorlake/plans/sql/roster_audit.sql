SELECT channel_id, 'conflicting_rows' AS finding
FROM roster
GROUP BY channel_id
HAVING count(DISTINCT (enabled, coalesce(poll_minutes, 15))) > 1
UNION ALL
SELECT channel_id, 'never_stored' FROM ${enabled_channels} enabled ANTI JOIN channels USING (channel_id)
UNION ALL
SELECT channel_id, 'enabled_but_inactive' FROM channels JOIN ${enabled_channels} USING (channel_id) WHERE NOT is_active
UNION ALL
SELECT channel_id, 'active_but_not_polled'
FROM channels
ANTI JOIN ${enabled_channels} enabled USING (channel_id)
WHERE is_active
