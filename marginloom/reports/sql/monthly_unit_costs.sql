-- uses: month_pools
SELECT period, month_m2 AS m2, paint_pool / area AS paint_per_m2, chemicals_pool / area AS chemicals_per_m2,
       labour_pool / area AS labour_per_m2, paint_per_m2 + chemicals_per_m2 + labour_per_m2 AS cost_per_m2,
       paint_qty / area AS paint_qty_per_m2
FROM (SELECT *, CASE WHEN month_m2 > 0 THEN month_m2::DOUBLE END AS area FROM month_pools)
