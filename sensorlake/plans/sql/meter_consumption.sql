WITH labels AS (
    SELECT channel_id, unnest(range(1, 9))::INT AS field_number, unnest([
        field1_name, field2_name, field3_name, field4_name, field5_name, field6_name, field7_name, field8_name
    ]) AS label
    FROM channels
), closings AS (
    SELECT channel_id, field_number, created_at::DATE AS reading_date,
        last(value ORDER BY created_at, entry_id) AS closing_value
    FROM ${field_values}
    JOIN labels USING (channel_id, field_number)
    WHERE lower(trim(label, ' ')) = 'meter total'
    GROUP BY ALL
)
SELECT *, (reading_date - lag(reading_date) OVER days)::INT AS days_covered,
    CASE WHEN closing_value >= lag(closing_value) OVER days
        THEN closing_value::DECIMAL(19, 6) - lag(closing_value) OVER days END::DECIMAL(19, 6) AS consumption
FROM closings
WINDOW days AS (PARTITION BY channel_id, field_number ORDER BY reading_date)
