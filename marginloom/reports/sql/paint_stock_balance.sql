-- uses: month_pools, monthly_supplier_spend
SELECT *, sum(bought_qty - used_qty) OVER (ORDER BY period) AS stock_change_qty
FROM (
    SELECT period, bought_qty, painted::DOUBLE * sum(bought_qty) OVER () / sum(painted) OVER () AS used_qty
    FROM (
        SELECT period, coalesce(s.paint_qty, 0) AS bought_qty, greatest(month_m2, 0) AS painted
        FROM month_pools FULL JOIN monthly_supplier_spend s USING (period)
    )
    WHERE period >= (SELECT min(period) FROM month_pools WHERE month_m2 > 0)
      AND period <= (SELECT max(period) FROM month_pools WHERE month_m2 > 0)
)
