-- uses: classify_supplier_lines
SELECT period, category, count(*) AS line_count, sum(quantity) AS quantity,
       coalesce(sum(amount) FILTER (starts_with(doc_no, 'FC-')), 0) AS invoiced,
       coalesce(sum(amount) FILTER (starts_with(doc_no, 'CC-')), 0) AS credited, sum(amount) AS net
FROM classify_supplier_lines
WHERE period IS NOT NULL
GROUP BY ALL
