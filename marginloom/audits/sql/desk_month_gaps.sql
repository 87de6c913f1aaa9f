-- uses: keyed_production
WITH delivered AS (
    SELECT DISTINCT CASE WHEN contains(source_file, '/') THEN split_part(source_file, '/', 1) ELSE '' END AS desk,
           period
    FROM keyed_production
    WHERE period IS NOT NULL AND article IS DISTINCT FROM '000000'
)
SELECT desk, (period + INTERVAL 1 MONTH)::DATE AS first_missing,
       (lead(period) OVER (PARTITION BY desk ORDER BY period) - INTERVAL 1 MONTH)::DATE AS last_missing,
       (date_diff('month', first_missing, last_missing) + 1)::INT AS months
FROM delivered
QUALIFY months > 0
