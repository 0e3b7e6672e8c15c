WITH both_sides AS (
    SELECT * FROM readings
    UNION ALL BY NAME
    SELECT * FROM ${typed_entries} WHERE reject_reason IS NULL
), cells AS (
    SELECT *
    FROM (
        SELECT channel_id, entry_id, polled_at, COLUMNS('created_at|field.|l.*itude|elevation|status')::VARCHAR
        FROM both_sides
    ) UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (channel_id, entry_id, polled_at))))
)
SELECT channel_id, entry_id, attribute, stored.value AS stored_value, polled.value AS polled_value,
    min(polled.polled_at) AS first_polled_at, count(*) AS copies
FROM cells AS stored
JOIN cells AS polled USING (channel_id, entry_id, attribute)
WHERE stored.polled_at IS NULL AND polled.polled_at IS NOT NULL AND stored.value IS DISTINCT FROM polled.value
GROUP BY ALL
