-- uses: profitability
WITH months AS (
    SELECT period, sum(m2)::DOUBLE AS m2, sum(revenue) AS revenue, sum(margin) AS margin
    FROM profitability
    GROUP BY period
    HAVING sum(m2) > 0
), totals AS (
    SELECT *, avg(total) OVER (PARTITION BY measure) AS overall
    FROM months UNPIVOT (total FOR measure IN (m2, revenue, margin))
)
SELECT measure, month(period)::INT AS month, count(*) AS periods, avg(total) AS mean_total,
       CASE WHEN max(overall) > 0 THEN avg(total) / max(overall) END AS seasonality
FROM totals
GROUP BY ALL
