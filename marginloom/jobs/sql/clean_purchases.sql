-- uses: purchase_invoices
SELECT DISTINCT doc_date, month(doc_date)::INT AS month, contact, concept, net
FROM purchase_invoices
