-- uses: conform_production, area_shares, month_pools
SELECT *, revenue - paint - chemicals - labour AS margin, CASE WHEN m2 > 0 THEN margin / m2 END AS margin_per_m2
FROM (
    SELECT row_id, r.customer, r.customer_id, r.period, r.article, r.description, r.m2,
           r.revenue * share_of_customer AS revenue, paint_pool * share_of_month AS paint,
           chemicals_pool * share_of_month AS chemicals, labour_pool * share_of_month AS labour
    FROM conform_production r JOIN area_shares USING (row_id) JOIN month_pools p ON p.period = r.period
)
