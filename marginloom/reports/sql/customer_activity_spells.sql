-- uses: conform_production
WITH active AS (
    SELECT customer_id, period, sum(m2) AS m2
    FROM conform_production
    WHERE period IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(m2) > 0
), gaps AS (
    SELECT *, date_diff('month', lag(period) OVER (PARTITION BY customer_id ORDER BY period), period) - 1 AS idle
    FROM active
), runs AS (
    SELECT *, count_if(idle IS DISTINCT FROM 0) OVER (PARTITION BY customer_id ORDER BY period) AS run FROM gaps
)
SELECT customer_id, min(period) AS first_period, max(period) AS last_period, count(*)::INT AS months, sum(m2) AS m2,
       nullif(max(idle), 0)::INT AS idle_before, max(period) = (SELECT max(period) FROM active) AS is_current
FROM runs
GROUP BY customer_id, run
