-- uses: conform_production
SELECT *, CASE WHEN month_m2 > 0 THEN m2::DOUBLE / month_m2::DOUBLE END AS share_of_month,
       CASE WHEN customer_m2 > 0 THEN m2::DOUBLE / customer_m2::DOUBLE END AS share_of_customer
FROM (
    SELECT row_id, period, customer_id, m2,
           coalesce(sum(m2) OVER (PARTITION BY period), 0) AS month_m2,
           coalesce(sum(m2) OVER (PARTITION BY period, customer_id), 0) AS customer_m2
    FROM conform_production
    WHERE period IS NOT NULL
)
WHERE customer_id IS NOT NULL
