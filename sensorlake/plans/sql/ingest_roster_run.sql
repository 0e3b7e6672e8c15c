WITH outcomes AS (
    SELECT poll_id, run_at, channel_id,
        CASE
            WHEN channel_id NOT IN (SELECT channel_id FROM roster WHERE enabled) THEN 'disabled'
            WHEN poll_id IN (SELECT poll_id FROM ${read_channel_info} WHERE reject_reason IS NOT NULL)
                THEN 'info_failed'
            WHEN (feed_status = 200 AND json_valid(feed_body)) IS NOT true THEN 'feed_failed'
            WHEN len(json_keys(feed_body)) = 0 THEN 'feed_failed'
            WHEN poll_id NOT IN (SELECT poll_id FROM ${read_feed}) THEN 'empty'
            ELSE 'loaded'
        END AS outcome
    FROM (SELECT DISTINCT * FROM polls)
    WHERE channel_id IN (SELECT channel_id FROM roster)
), counts AS (
    SELECT poll_id, count(*) AS fetched, count(entries.reject_reason) AS rejected, count(added.entry_id) AS inserted
    FROM ${typed_entries} entries
    LEFT JOIN ${new_entries} added USING (poll_id, position)
    WHERE poll_id IN (SELECT poll_id FROM outcomes WHERE outcome = 'loaded')
    GROUP BY poll_id
)
SELECT poll_id, run_at, channel_id, outcome, outcome NOT IN ('info_failed', 'feed_failed') AS success,
    coalesce(fetched, 0) AS fetched, coalesce(rejected, 0) AS rejected, coalesce(inserted, 0) AS inserted,
    coalesce(fetched - rejected - inserted, 0) AS duplicates
FROM outcomes
LEFT JOIN counts USING (poll_id)
