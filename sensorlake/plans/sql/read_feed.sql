WITH feeds AS (
    SELECT poll_id, channel_id,
        CASE WHEN feed_status = 200 AND json_valid(feed_body) THEN json_extract(feed_body, '$.feeds[*]') END AS entries
    FROM (SELECT DISTINCT * FROM polls)
), entries AS (
    SELECT poll_id, channel_id, unnest(range(len(entries))) AS position, unnest(entries) AS entry FROM feeds
)
SELECT poll_id, position::INT AS position, channel_id,
    ${integer_entry_id} AS entry_id,
    entry ->> 'created_at' AS created_at,
    entry ->> 'field1' AS field1,
    entry ->> 'field2' AS field2,
    entry ->> 'field3' AS field3,
    entry ->> 'field4' AS field4,
    entry ->> 'field5' AS field5,
    entry ->> 'field6' AS field6,
    entry ->> 'field7' AS field7,
    entry ->> 'field8' AS field8,
    entry ->> 'latitude' AS latitude,
    entry ->> 'longitude' AS longitude,
    entry ->> 'elevation' AS elevation,
    entry ->> 'status' AS status
FROM entries
