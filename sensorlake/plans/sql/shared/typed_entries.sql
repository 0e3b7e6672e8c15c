WITH texts AS (
    SELECT *, created_at AS time_text,
        [field1, field2, field3, field4, field5, field6, field7, field8, latitude, longitude, elevation] AS texts
    FROM ${read_feed}
), numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*')
            THEN regexp_extract(text, '[^ \t-\r]+') END
        FOR text IN texts
    ] AS numbers
    FROM texts
), typed AS (
    SELECT poll_id, position, channel_id, entry_id, time_text, texts, numbers,
        ${utc_time} AS created_at,
        TRY_CAST(numbers[1] AS DECIMAL(18, 6)) AS field1,
        TRY_CAST(numbers[2] AS DECIMAL(18, 6)) AS field2,
        TRY_CAST(numbers[3] AS DECIMAL(18, 6)) AS field3,
        TRY_CAST(numbers[4] AS DECIMAL(18, 6)) AS field4,
        TRY_CAST(numbers[5] AS DECIMAL(18, 6)) AS field5,
        TRY_CAST(numbers[6] AS DECIMAL(18, 6)) AS field6,
        TRY_CAST(numbers[7] AS DECIMAL(18, 6)) AS field7,
        TRY_CAST(numbers[8] AS DECIMAL(18, 6)) AS field8,
        TRY_CAST(numbers[9] AS DECIMAL(10, 8)) AS latitude,
        TRY_CAST(numbers[10] AS DECIMAL(11, 8)) AS longitude,
        TRY_CAST(numbers[11] AS DECIMAL(10, 2)) AS elevation,
        status
    FROM numbers
)
SELECT * EXCLUDE (time_text, texts, numbers),
    CASE
        WHEN entry_id IS NULL THEN 'missing_id'
        WHEN time_text IS NULL THEN 'missing_time'
        WHEN created_at IS NULL THEN 'bad_time'
        WHEN list_count(numbers) > list_count(
                [field1, field2, field3, field4, field5, field6, field7, field8, latitude, longitude, elevation])
            OR list_bool_or([
                regexp_full_match(text, '(?i)[ \t-\r]*[+-]?(nan|inf|infinity)[ \t-\r]*') FOR text IN texts
            ]) THEN 'bad_number'
        WHEN length(status) > 50 THEN 'status_too_long'
    END AS reject_reason
FROM typed
JOIN (SELECT DISTINCT poll_id, polled_at FROM polls) USING (poll_id)
