-- uses: area_shares
SELECT count(*) AS row_count,
       count(*) FILTER (month_m2 = 0) AS zero_month_rows,
       count(*) FILTER (customer_m2 = 0) AS zero_customer_rows,
       count(*) FILTER (month_m2 < 0) AS negative_month_rows,
       count(*) FILTER (customer_m2 < 0) AS negative_customer_rows
FROM area_shares
