-- uses: profitability
SELECT year, quarter, customer_id, sum(m2) AS m2, sum(revenue) AS revenue, sum(margin) AS margin,
       count(DISTINCT article) AS articles, CASE WHEN sum(m2) > 0 THEN sum(margin) / sum(m2) END AS margin_per_m2
FROM (SELECT *, year(period)::INT AS year, quarter(period)::INT AS quarter FROM profitability WHERE margin IS NOT NULL)
GROUP BY ROLLUP (year, quarter), ROLLUP (customer_id)
HAVING count(*) > 0
