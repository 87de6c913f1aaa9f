-- uses: clean_purchases
SELECT date_trunc('month', doc_date)::DATE AS period, count(*) AS invoices, count(DISTINCT contact) AS contacts,
       coalesce(sum(net), 0) AS net
FROM clean_purchases
WHERE doc_date IS NOT NULL
GROUP BY ALL
