-- uses: keyed_production, conform_production
WITH members AS (
    SELECT 1 AS step, row_id FROM keyed_production
    UNION ALL SELECT 2, row_id FROM conform_production
    UNION ALL SELECT 3, row_id FROM conform_production WHERE period IS NOT NULL
    UNION ALL SELECT 4, row_id FROM conform_production WHERE period IS NOT NULL AND customer_id IS NOT NULL
)
SELECT stage, count(row_id) AS row_count,
       coalesce(lag(count(row_id)) OVER (ORDER BY step) - count(row_id), 0) AS dropped,
       count(DISTINCT source_file) AS files, count(DISTINCT period) AS months,
       count(DISTINCT customer_id) AS customers, count(DISTINCT article) AS articles
FROM (VALUES (1, 'read'), (2, 'conformed'), (3, 'dated'), (4, 'reported')) stages(step, stage)
LEFT JOIN members USING (step)
LEFT JOIN keyed_production USING (row_id)
GROUP BY step, stage
