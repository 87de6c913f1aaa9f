-- uses: customer_monthly_trend
SELECT m.customer_id, m.period, count(s.margin) AS months, sum(s.m2) AS m2, sum(s.margin) AS margin,
       CASE WHEN sum(s.m2) > 0 THEN sum(s.margin) / sum(s.m2) END AS margin_per_m2
FROM customer_monthly_trend m
JOIN customer_monthly_trend s
  ON s.customer_id = m.customer_id AND date_diff('month', s.period, m.period) BETWEEN 0 AND 11
GROUP BY ALL
