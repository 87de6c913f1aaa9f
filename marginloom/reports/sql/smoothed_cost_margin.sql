-- uses: profitability, month_pools
WITH rates AS (
    SELECT m.period, sum(u.paint_pool + u.chemicals_pool)::DOUBLE / sum(u.month_m2)::DOUBLE AS material_rate
    FROM month_pools m JOIN month_pools u ON date_diff('month', u.period, m.period) BETWEEN 0 AND 2
    WHERE u.paint_pool IS NOT NULL AND u.month_m2 > 0
    GROUP BY m.period
), customers AS (
    SELECT customer_id, period, sum(m2) AS m2, sum(revenue) - sum(labour) AS before_materials
    FROM profitability
    WHERE revenue IS NOT NULL AND labour IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, period, m2, material_rate, before_materials - material_rate * m2 AS margin,
       CASE WHEN m2 > 0 THEN margin / m2 END AS margin_per_m2
FROM customers LEFT JOIN rates USING (period)
