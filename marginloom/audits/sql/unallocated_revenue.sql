-- uses: consolidate_production, revenue_by_customer
SELECT file_path, period, customer_code, revenue
FROM revenue_by_customer
JOIN (SELECT DISTINCT file_path, period FROM consolidate_production) USING (file_path)
ANTI JOIN (SELECT file_path, customer_code FROM consolidate_production WHERE article <> '0')
    USING (file_path, customer_code)
WHERE regexp_full_match(customer_code, '\d+') AND revenue <> 0
