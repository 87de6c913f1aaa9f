-- uses: profitability
SELECT customer_id, period, sum(m2) AS m2, sum(revenue) AS revenue, sum(paint) AS paint, sum(chemicals) AS chemicals,
       sum(labour) AS labour, sum(margin) AS margin,
       CASE WHEN sum(m2) FILTER (margin IS NOT NULL) > 0 THEN sum(margin) / sum(m2) FILTER (margin IS NOT NULL) END
           AS margin_per_m2
FROM profitability
GROUP BY customer_id, period
