SELECT coalesce(nullif(lower(trim(labels[field_number], ' ')), ''), '(unlabelled)') AS label,
    created_at::DATE AS reading_date, count(DISTINCT channel_id) AS channel_count, count(*) AS value_count,
    avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM ${field_values} measured
LEFT JOIN (
    SELECT channel_id,
        [field1_name, field2_name, field3_name, field4_name, field5_name, field6_name, field7_name, field8_name]
            AS labels
    FROM channels
) USING (channel_id)
GROUP BY ALL
