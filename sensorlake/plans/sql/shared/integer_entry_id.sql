-- An expression: the id in the JSON object `entry`, if it is an integer.
CASE WHEN json_type(entry, 'entry_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(entry ->> 'entry_id' AS BIGINT) END
