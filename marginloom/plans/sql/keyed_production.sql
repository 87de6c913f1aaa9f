-- Every hand-off row, total rows included, with its period and article key.
SELECT * EXCLUDE (article, label, code, bare, year, month),
       CASE WHEN year >= 1 AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS period,
       CASE WHEN code <> '' THEN lpad(bare, greatest(length(bare), 6)::INT, '0') END AS article
FROM (
    SELECT *,
           lower(regexp_replace(month_label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS label,
           regexp_replace(article, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code,
           regexp_replace(code, '\.0$', '') AS bare,
           CASE WHEN regexp_full_match(label, '\d{4}-\d{2}') THEN left(label, 4)::INT
                WHEN regexp_matches(label, '-\d{4}$') THEN right(label, 4)::INT
                WHEN regexp_matches(label, '-\d{2}$') THEN 2000 + right(label, 2)::INT
                ELSE 2025 END AS year,
           CASE WHEN regexp_full_match(label, '\d{4}-\d{2}') THEN right(label, 2)::INT
                WHEN regexp_full_match(label, '\d{2}-\d{4}') THEN left(label, 2)::INT
                ELSE list_position(
                    ['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic'],
                    left(label, 3)) END AS month
    FROM production_rows
)
