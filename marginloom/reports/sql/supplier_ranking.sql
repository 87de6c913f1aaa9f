-- uses: purchase_invoices
SELECT *, rank() OVER (PARTITION BY year ORDER BY net) AS spend_rank,
       net::DOUBLE / nullif(sum(net) OVER (PARTITION BY year), 0)::DOUBLE AS spend_share
FROM (
    SELECT year(doc_date)::INT AS year, supplier_code, count(*) AS invoices, coalesce(sum(net), 0) AS net
    FROM purchase_invoices
    WHERE doc_date IS NOT NULL AND supplier_code IS NOT NULL
    GROUP BY ALL
)
