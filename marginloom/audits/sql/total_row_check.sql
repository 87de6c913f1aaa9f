-- uses: keyed_production
SELECT *, stated_m2 - detail_m2 AS difference, abs(difference) * 1000 <= abs(stated_m2) AS agrees
FROM (
    SELECT source_file, loaded_at, count(*) FILTER (is_total) AS total_rows,
           count(*) FILTER (NOT is_total) AS detail_rows,
           last(m2 ORDER BY row_id) FILTER (is_total) AS stated_m2,
           coalesce(sum(m2) FILTER (NOT is_total), 0) AS detail_m2
    FROM (SELECT *, article IS NOT DISTINCT FROM '000000' AS is_total FROM keyed_production)
    GROUP BY ALL
)
