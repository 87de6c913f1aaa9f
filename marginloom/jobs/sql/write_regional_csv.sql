SELECT row_id, nullif(month_label, '') AS month_label, nullif(article, '') AS article,
       nullif(description, '') AS description, customer_id, nullif(customer, '') AS customer,
       replace(CAST(CASE WHEN abs(COLUMNS('^(m2|revenue|labour)$')) % 0.02 = 0.005
                         THEN trunc(COLUMNS('^(m2|revenue|labour)$'), 2)
                         ELSE round(COLUMNS('^(m2|revenue|labour)$'), 2) END AS VARCHAR), '.', ',')
FROM production_rows
