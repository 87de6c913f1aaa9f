-- uses: customer_monthly_trend, month_pools, monthly_purchase_costs
SELECT customer_id, period, m2, margin,
       (coalesce(equipment, 0)::DOUBLE - coalesce(net, 0)::DOUBLE) * m2 / month_m2 AS overhead,
       margin - overhead AS loaded_margin, CASE WHEN m2 > 0 THEN loaded_margin / m2 END AS loaded_margin_per_m2
FROM customer_monthly_trend JOIN month_pools USING (period) LEFT JOIN monthly_purchase_costs USING (period)
WHERE margin IS NOT NULL
