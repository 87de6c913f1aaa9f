-- uses: profitability
SELECT period, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(m2), 0) AS m2,
       coalesce(sum(paint), 0) + coalesce(sum(chemicals), 0) + coalesce(sum(labour), 0) AS variable_cost,
       coalesce(sum(margin), 0) AS margin, count(DISTINCT customer_id) AS customers,
       count(DISTINCT article) AS articles
FROM profitability
GROUP BY period
