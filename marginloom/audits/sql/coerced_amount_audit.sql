-- uses: typed_supplier_lines
SELECT date_trunc('month', day)::DATE AS period, count(*) AS line_count, count(*) FILTER (text = '') AS missing_lines,
       count(recovered) AS recoverable_lines,
       count(*) FILTER (text <> '' AND recovered IS NULL AND amount IS NULL) AS junk_lines,
       coalesce(sum(recovered), 0) AS recovered_amount
FROM (
    SELECT *, regexp_replace(coalesce(raw_amount, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text,
           CASE WHEN regexp_full_match(text, '-?\d{1,3}(\.\d{3})+,\d+')
                THEN TRY_CAST(replace(replace(text, '.', ''), ',', '.') AS DECIMAL(18,4)) END AS recovered
    FROM typed_supplier_lines
)
GROUP BY ALL
