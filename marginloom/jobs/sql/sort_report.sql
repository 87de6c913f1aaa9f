-- uses: profitability
SELECT row_number() OVER (ORDER BY period, customer NULLS LAST, article NULLS LAST, row_id) AS line_no, *
FROM profitability
