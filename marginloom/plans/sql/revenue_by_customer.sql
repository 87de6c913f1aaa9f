-- uses: statement_lines
SELECT file_path, customer_code, sum(amount) AS revenue, count(*) AS line_count
FROM statement_lines
WHERE customer_code IS NOT NULL
GROUP BY ALL
