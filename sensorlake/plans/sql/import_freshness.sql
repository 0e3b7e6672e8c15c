SELECT max(imported_at) AS last_import,
    date_diff('minute', max(imported_at), TIMESTAMP '2025-03-12 18:00:00') AS minutes_ago,
    coalesce(max(imported_at) >= TIMESTAMP '2025-03-12 16:00:00', false) AS is_fresh
FROM readings
