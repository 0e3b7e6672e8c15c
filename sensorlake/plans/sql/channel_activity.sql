WITH answers AS (
    SELECT channel_id,
        CASE WHEN info_status = 200 AND json_valid(info_body) THEN info_body::JSON END AS info,
        CASE WHEN last_status = 200 AND json_valid(last_body) THEN last_body::JSON END AS entry
    FROM probes
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY probed_at DESC, probe_id DESC) = 1
), decoded AS (
    SELECT channel_id,
        coalesce(info ->> 'name', 'Unknown') AS channel_name,
        left(coalesce(info ->> 'description', ''), 50) AS description,
        len([slot FOR slot IN range(1, 9) IF (info ->> ('field' || slot)) <> ''])::INT AS field_count,
        ${integer_entry_id} AS last_entry_id,
        ${utc_time} AS last_update
    FROM (SELECT *, entry ->> 'created_at' AS time_text FROM answers)
    WHERE len(json_keys(info)) > 0
)
SELECT channel_id,
    CASE
        WHEN last_update IS NULL THEN 'not_accessible'
        WHEN last_update > TIMESTAMP '2025-03-05 18:00:00' THEN 'active'
        ELSE 'inactive'
    END AS state,
    channel_name, description, field_count, last_entry_id, last_update,
    epoch(TIMESTAMP '2025-03-12 18:00:00' - last_update) / 3600 AS age_hours
FROM answers
LEFT JOIN (SELECT * FROM decoded WHERE last_update IS NOT NULL) USING (channel_id)
