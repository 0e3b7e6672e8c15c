SELECT * EXCLUDE (reading_id) FROM readings WHERE created_at >= TIMESTAMP '2024-11-01'
