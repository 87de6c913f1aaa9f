-- The classified supplier lines that name a product.
-- uses: classify_supplier_lines
SELECT *, upper(regexp_replace(description, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS product
FROM classify_supplier_lines
WHERE product <> ''
