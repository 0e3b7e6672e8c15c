SELECT channel_id, min(coalesce(poll_minutes, 15)) AS poll_minutes FROM roster WHERE enabled GROUP BY ALL
