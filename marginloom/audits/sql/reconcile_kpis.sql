-- uses: profitability
WITH sums AS (
    SELECT coalesce(sum(revenue), 0) AS revenue, coalesce(sum(m2), 0)::DOUBLE AS m2,
           coalesce(sum(paint), 0) + coalesce(sum(chemicals), 0) + coalesce(sum(labour), 0) AS variable_cost,
           coalesce(sum(margin), 0) AS margin,
           (SELECT count(DISTINCT customer_id)::DOUBLE FROM profitability) AS customers
    FROM profitability
    WHERE period = DATE '2025-01-01'
), booked AS (
    SELECT metric, sum(expected)::DOUBLE AS expected
    FROM control_totals
    WHERE period = DATE '2025-01-01' AND metric <> 'customers'
    GROUP BY metric
)
SELECT metric, CASE WHEN metric IN ('revenue', 'm2') THEN 'hard' ELSE 'info' END AS severity, actual, expected,
       CASE WHEN expected = 0 THEN 0 ELSE 100 * (actual - expected) / expected END AS deviation_pct,
       CASE abs(deviation_pct) <= CASE metric WHEN 'revenue' THEN 5 WHEN 'm2' THEN 0.1 END
            WHEN true THEN 'ok' WHEN false THEN 'fail' END AS verdict
FROM (FROM sums UNPIVOT (actual FOR metric IN (revenue, m2, variable_cost, margin, customers)))
LEFT JOIN booked USING (metric)
