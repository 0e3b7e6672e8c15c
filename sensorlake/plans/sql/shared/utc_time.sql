-- An expression: the ISO time in `time_text` in UTC, or null.
CASE WHEN regexp_full_match(
    time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
) THEN TRY_CAST(regexp_extract(time_text, '^[^T]+T[0-9:.]+') AS TIMESTAMP) - to_minutes(
    CASE WHEN time_text[-6] IN ('+', '-')
        THEN (time_text[-6] || '1')::INT * (60 * time_text[-5:-4]::INT + time_text[-2:]::INT)
        ELSE 0 END
) END
