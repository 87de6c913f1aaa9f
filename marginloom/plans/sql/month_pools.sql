-- Each production month's whole area and its three cost pools.
-- uses: conform_production, monthly_supplier_spend
SELECT period, month_m2, labour_pool, paint AS paint_pool, chemicals AS chemicals_pool, paint_qty, equipment
FROM (
    SELECT period, coalesce(sum(m2), 0) AS month_m2,
           arg_min(labour, row_id) FILTER (labour IS NOT NULL) AS labour_pool
    FROM conform_production
    WHERE period IS NOT NULL
    GROUP BY period
) LEFT JOIN monthly_supplier_spend USING (period)
