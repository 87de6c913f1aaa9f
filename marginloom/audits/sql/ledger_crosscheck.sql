-- uses: classify_supplier_lines
SELECT doc_no, purchase_net, supplier_amount, purchase_net + supplier_amount AS difference,
       CASE WHEN supplier_amount IS NULL THEN 'only_purchases' WHEN purchase_net IS NULL THEN 'only_supplier'
            WHEN abs(difference) <= 0.05 THEN 'equal' ELSE 'different' END AS status
FROM (
    SELECT doc_no, sum(coalesce(net, 0)) AS purchase_net
    FROM purchase_ledger
    WHERE left(doc_no, 3) IN ('FC-', 'CC-') AND (starts_with(contact, '(30002)') OR contact = 'EMPRENDIMIENTOS 30002')
    GROUP BY doc_no
) FULL JOIN (SELECT doc_no, sum(amount) AS supplier_amount FROM classify_supplier_lines GROUP BY doc_no) USING (doc_no)
