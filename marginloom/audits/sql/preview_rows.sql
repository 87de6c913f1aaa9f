SELECT row_id, month_label, article, description, customer_id, customer, m2, revenue, labour
FROM production_rows
ORDER BY row_id
LIMIT 5
