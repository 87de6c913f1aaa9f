-- uses: customer_ranking
SELECT year, customer_id, m2, margin_per_m2, benchmark, (benchmark - margin_per_m2) * m2 AS shortfall,
       CASE WHEN revenue > 0 THEN 100 * shortfall / revenue END AS price_rise_pct
FROM (
    SELECT *, sum(margin) OVER w / sum(m2) OVER w AS benchmark, avg(m2) OVER w AS mean_m2
    FROM customer_ranking
    WHERE margin_per_m2 IS NOT NULL
    WINDOW w AS (PARTITION BY year)
)
WHERE m2 > mean_m2 AND benchmark - margin_per_m2 > 0.01
