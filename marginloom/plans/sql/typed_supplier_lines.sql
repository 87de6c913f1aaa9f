-- The supplier's invoice and credit lines, with null for what cannot be read.
SELECT doc_no, description, loaded_at, amount AS raw_amount,
       regexp_extract(doc_date, '^[\s\v\x85\pZ]*(\d{4}-\d{2}-\d{2})', 1) AS iso_date,
       CASE WHEN iso_date >= '0001' THEN TRY_CAST(iso_date AS DATE) END AS day,
       TRY_CAST(regexp_extract(replace(quantity, ',', '.'),
           '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1) AS DECIMAL(18,4)) AS quantity,
       TRY_CAST(regexp_extract(replace(amount, ',', '.'),
           '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1) AS DECIMAL(18,4)) AS amount
FROM supplier_ledger
WHERE left(doc_no, 3) IN ('FC-', 'CC-')
