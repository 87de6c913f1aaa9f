-- uses: keyed_production
SELECT row_id, period, article, description, customer_id, customer, m2, revenue, labour, loaded_at
FROM keyed_production
WHERE article IS DISTINCT FROM '000000'
