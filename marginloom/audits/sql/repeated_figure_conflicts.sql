-- uses: conform_production
SELECT figure, period, customer_id, count(DISTINCT value) AS versions, min(value) AS lowest, max(value) AS highest,
       arg_min(value, row_id) AS first_figure
FROM (
    SELECT 'labour' AS figure, period, NULL AS customer_id, labour AS value, row_id FROM conform_production
    UNION ALL
    SELECT 'revenue', period, customer_id, revenue, row_id FROM conform_production WHERE customer_id IS NOT NULL
)
WHERE period IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
HAVING versions > 1
