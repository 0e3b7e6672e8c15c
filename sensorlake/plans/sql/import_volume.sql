SELECT imported_at::DATE AS import_date, count(*) AS record_count
FROM readings
WHERE imported_at >= TIMESTAMP '2025-03-11 18:00:00'
GROUP BY ALL
