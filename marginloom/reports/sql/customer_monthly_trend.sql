-- uses: profitability
WITH months AS (
    SELECT *, CASE WHEN m2 > 0 THEN margin / m2 END AS margin_per_m2
    FROM (
        SELECT customer_id, period, sum(m2) FILTER (margin IS NOT NULL) AS m2,
               sum(revenue) FILTER (margin IS NOT NULL) AS revenue, sum(margin) AS margin
        FROM profitability
        GROUP BY ALL
    )
)
SELECT m.*, p.margin_per_m2 AS previous_margin_per_m2
FROM months m LEFT JOIN months p ON p.customer_id = m.customer_id AND p.period = m.period - INTERVAL 1 MONTH
