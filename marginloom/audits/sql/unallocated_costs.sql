-- uses: conform_production, month_pools
SELECT period, row_count, m2, paint_pool * share AS paint, chemicals_pool * share AS chemicals,
       labour_pool * share AS labour
FROM (
    SELECT *, CASE WHEN month_m2 > 0 THEN m2::DOUBLE / month_m2::DOUBLE END AS share
    FROM (
        SELECT period, count(*) AS row_count, coalesce(sum(m2), 0) AS m2
        FROM conform_production
        WHERE customer_id IS NULL
        GROUP BY period
    ) JOIN month_pools USING (period)
)
