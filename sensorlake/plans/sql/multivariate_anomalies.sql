WITH points AS (
    SELECT channel_id, entry_id, created_at, field1, field2
    FROM readings
    WHERE field1 IS NOT NULL AND field2 IS NOT NULL AND created_at >= TIMESTAMP '2025-02-10 18:00:00'
), shapes AS (
    SELECT channel_id, avg(field1) AS mean1, avg(field2) AS mean2,
        var_samp(field1) AS variance1, var_samp(field2) AS variance2, covar_samp(field1, field2) AS covariance
    FROM points
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(field1) < max(field1) AND min(field2) < max(field2)
        AND abs(corr(field1, field2)) <= 0.999
)
SELECT points.*,
    sqrt((variance2 * (field1 - mean1) ** 2 + variance1 * (field2 - mean2) ** 2
        - 2 * covariance * (field1 - mean1) * (field2 - mean2)) / (variance1 * variance2 - covariance ** 2)) AS distance
FROM points
JOIN shapes USING (channel_id)
WHERE distance > 3
