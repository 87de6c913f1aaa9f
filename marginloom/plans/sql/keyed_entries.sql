-- The article list's entries that have a code, with its key.
SELECT * EXCLUDE (article, code, bare), lpad(bare, greatest(length(bare), 6)::INT, '0') AS article
FROM (
    SELECT *, regexp_replace(article, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code,
           regexp_replace(code, '\.0$', '') AS bare
    FROM article_sheet
)
WHERE code <> ''
