SELECT DISTINCT doc_no, p.loaded_at AS purchase_loaded_at, s.loaded_at AS supplier_loaded_at
FROM purchase_ledger p JOIN supplier_ledger s USING (doc_no)
WHERE left(doc_no, 3) IN ('FC-', 'CC-')
  AND (starts_with(contact, '(30002)') OR contact = 'EMPRENDIMIENTOS 30002')
  AND p.loaded_at BETWEEN s.loaded_at - INTERVAL 720 HOURS AND s.loaded_at + INTERVAL 720 HOURS
