SELECT channel_id, count(*) AS records FROM readings GROUP BY ALL
