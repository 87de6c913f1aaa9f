-- uses: profitability
SELECT *, CASE WHEN m2 > 0 THEN margin / m2 END AS margin_per_m2
FROM (
    SELECT customer_id, article, arg_max(description, row_id) FILTER (description IS NOT NULL) AS description,
           sum(m2) FILTER (margin IS NOT NULL) AS m2, sum(margin) AS margin
    FROM profitability
    GROUP BY ALL
)
