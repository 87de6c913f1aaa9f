-- uses: purchase_invoices
SELECT doc_date, contact, concept, net, count(DISTINCT doc_no) AS invoices, min(doc_no) AS first_doc_no,
       max(doc_no) AS last_doc_no, net::DECIMAL(38,4) * (invoices - 1) AS merged_net
FROM purchase_invoices
GROUP BY doc_date, contact, concept, net
HAVING invoices > 1
