-- uses: kpi_totals
WITH actual AS (
    SELECT * FROM (SELECT period, revenue, m2::DOUBLE AS m2, variable_cost, margin FROM kpi_totals)
    UNPIVOT (actual FOR metric IN (revenue, m2, variable_cost, margin))
), booked AS (
    SELECT period, metric, sum(expected)::DOUBLE AS expected FROM control_totals GROUP BY ALL
), checks AS (
    SELECT period, unnest(['revenue', 'm2', 'variable_cost', 'margin']) AS metric, unnest([5, 0.1]) AS tolerance
    FROM (SELECT period FROM kpi_totals UNION SELECT period FROM control_totals WHERE period IS NOT NULL)
)
SELECT period, metric, CASE WHEN tolerance IS NULL THEN 'info' ELSE 'hard' END AS severity, actual.actual, expected,
       CASE WHEN actual.actual IS NULL THEN NULL WHEN expected = 0 THEN 0
            ELSE 100 * (actual.actual - expected) / expected END AS deviation_pct,
       CASE abs(deviation_pct) <= tolerance WHEN true THEN 'ok' WHEN false THEN 'fail' END AS verdict
FROM checks LEFT JOIN actual USING (period, metric) LEFT JOIN booked USING (period, metric)
