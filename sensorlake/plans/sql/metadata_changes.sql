WITH versions AS (
    SELECT * FROM channels
    UNION ALL BY NAME
    SELECT *
    FROM ${read_channel_info} info
    JOIN (SELECT DISTINCT poll_id, polled_at FROM polls) USING (poll_id)
    WHERE reject_reason IS NULL
)
SELECT poll_id, attribute, channel_id, polled_at, lag(new_value) OVER in_order AS old_value, new_value
FROM versions UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (
    channel_name, description,
    field1_name, field2_name, field3_name, field4_name, field5_name, field6_name, field7_name, field8_name
))
WINDOW in_order AS (PARTITION BY channel_id, attribute ORDER BY polled_at NULLS FIRST, poll_id)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
