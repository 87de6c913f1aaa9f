-- uses: keyed_production
SELECT source_file, count(*) AS loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_max(row_count, loaded_at) - arg_min(row_count, loaded_at) AS row_change,
       arg_max(m2, loaded_at) - arg_min(m2, loaded_at) AS m2_change
FROM (
    SELECT source_file, loaded_at, count(*) FILTER (article IS DISTINCT FROM '000000') AS row_count,
           coalesce(sum(m2) FILTER (article IS DISTINCT FROM '000000'), 0) AS m2
    FROM keyed_production
    GROUP BY ALL
)
GROUP BY source_file
HAVING loads > 1
