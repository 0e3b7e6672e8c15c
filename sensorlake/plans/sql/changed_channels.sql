WITH probed AS (
    SELECT channel_id,
        ${integer_entry_id} AS probed_entry_id
    FROM (SELECT *, CASE WHEN last_status = 200 AND json_valid(last_body) THEN last_body::JSON END AS entry FROM probes)
    WHERE probed_entry_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY probed_at DESC, probe_id DESC) = 1
)
SELECT *
FROM probed
LEFT JOIN (SELECT channel_id, max(entry_id) AS stored_entry_id FROM readings GROUP BY ALL) USING (channel_id)
WHERE probed_entry_id IS DISTINCT FROM stored_entry_id
