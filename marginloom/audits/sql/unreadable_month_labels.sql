-- uses: keyed_production
SELECT month_label, count(*) AS row_count, coalesce(sum(m2), 0) AS m2, min(source_file) AS example_file
FROM keyed_production
WHERE period IS NULL AND article IS DISTINCT FROM '000000'
GROUP BY month_label
