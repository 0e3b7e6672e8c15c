WITH answers AS (
    SELECT poll_id, channel_id,
        CASE WHEN info_status = 200 AND json_valid(info_body) THEN info_body::JSON END AS info,
        '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*' AS number
    FROM (SELECT DISTINCT * FROM polls)
), decoded AS (
    SELECT poll_id, channel_id, info,
        info ->> 'name' AS channel_name,
        info ->> 'description' AS description,
        CASE WHEN regexp_full_match(info ->> 'latitude', number)
            THEN TRY_CAST(info ->> 'latitude' AS DECIMAL(10, 8)) END AS latitude,
        CASE WHEN regexp_full_match(info ->> 'longitude', number)
            THEN TRY_CAST(info ->> 'longitude' AS DECIMAL(11, 8)) END AS longitude,
        info ->> 'field1' AS field1_name,
        info ->> 'field2' AS field2_name,
        info ->> 'field3' AS field3_name,
        info ->> 'field4' AS field4_name,
        info ->> 'field5' AS field5_name,
        info ->> 'field6' AS field6_name,
        info ->> 'field7' AS field7_name,
        info ->> 'field8' AS field8_name
    FROM answers
), judged AS (
    SELECT poll_id, channel_id,
        CASE
            WHEN coalesce(len(json_keys(info)), 0) = 0 THEN 'bad_response'
            WHEN channel_name IS NULL THEN 'missing_name'
            WHEN length(channel_name) > 255 OR greatest(
                length(field1_name), length(field2_name), length(field3_name), length(field4_name),
                length(field5_name), length(field6_name), length(field7_name), length(field8_name)
            ) > 100 THEN 'text_too_long'
            WHEN (info ->> 'latitude') IS NOT NULL AND latitude IS NULL
                OR (info ->> 'longitude') IS NOT NULL AND longitude IS NULL THEN 'bad_coordinate'
        END AS reject_reason
    FROM decoded
)
SELECT judged.*, decoded.* EXCLUDE (poll_id, channel_id, info)
FROM judged
LEFT JOIN decoded ON judged.poll_id = decoded.poll_id AND reject_reason IS NULL
