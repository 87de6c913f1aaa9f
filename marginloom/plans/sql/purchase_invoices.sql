SELECT DISTINCT doc_no, day AS doc_date, date_trunc('month', day)::DATE AS period,
       nullif(regexp_extract(contact, '^\((\d+)\)', 1), '') AS supplier_code, contact, concept, net
FROM (
    SELECT *, regexp_extract(doc_date, '^[\s\v\x85\pZ]*(\d{4}-\d{2}-\d{2})', 1) AS iso_date,
           CASE WHEN iso_date >= '0001' THEN TRY_CAST(iso_date AS DATE) END AS day,
           regexp_full_match(coalesce(doc_date, ''), '[\s\v\x85\pZ]*') AS is_undated
    FROM purchase_ledger
)
WHERE starts_with(doc_no, 'FC')
  AND NOT coalesce(starts_with(contact, '(30002)') OR contact = 'EMPRENDIMIENTOS 30002', false)
  AND (day IS NOT NULL OR is_undated)
