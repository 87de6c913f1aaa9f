-- uses: profitability
SELECT *, rank() OVER (PARTITION BY year ORDER BY round(margin_per_m2, 4) DESC NULLS LAST) AS margin_rank
FROM (
    SELECT *, CASE WHEN m2 > 0 THEN margin / m2 END AS margin_per_m2
    FROM (
        SELECT year(period)::INT AS year, customer_id,
               arg_max(customer, row_id) FILTER (customer IS NOT NULL) AS customer,
               sum(m2) FILTER (margin IS NOT NULL) AS m2, sum(revenue) FILTER (margin IS NOT NULL) AS revenue,
               sum(margin) AS margin
        FROM profitability
        GROUP BY ALL
    )
)
