-- uses: conform_production
SELECT *, CASE WHEN m2 > 0 THEN revenue::DOUBLE / m2::DOUBLE END AS revenue_per_m2
FROM (
    SELECT period, customer_id, count(*) AS row_count, coalesce(sum(m2), 0) AS m2,
           arg_max(revenue, row_id) FILTER (revenue IS NOT NULL) AS revenue
    FROM conform_production
    WHERE period IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
