-- uses: profitability, area_shares, cost_material_issues
WITH used AS (
    SELECT period, article, sum(cost) AS cost
    FROM cost_material_issues WHERE category <> 'equipment' AND cost IS NOT NULL GROUP BY ALL
), drawn AS (
    SELECT * FROM used
    LEFT JOIN (SELECT period, article, sum(m2) AS article_m2 FROM conform_production WHERE m2 > 0 GROUP BY ALL)
    USING (period, article)
), pools AS (
    SELECT period, coalesce(sum(cost) FILTER (article_m2 IS NULL), 0) AS pool FROM drawn GROUP BY period
)
SELECT row_id, p.customer_id, p.period, p.article, p.m2, revenue,
       CASE WHEN pool IS NULL THEN NULL WHEN p.m2 > 0 THEN coalesce(cost * p.m2 / article_m2, 0) ELSE 0 END
           AS direct_materials,
       pool * share_of_month AS common_materials, labour,
       revenue - direct_materials - common_materials - labour AS margin,
       CASE WHEN p.m2 > 0 THEN margin / p.m2 END AS margin_per_m2
FROM (SELECT * EXCLUDE (margin, margin_per_m2) FROM profitability) p
JOIN area_shares USING (row_id)
LEFT JOIN pools ON pools.period = p.period
LEFT JOIN drawn ON drawn.period = p.period AND drawn.article = p.article
