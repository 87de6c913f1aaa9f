-- An issue costs the value of the units issued up to and with it, less the value of those before it.
-- uses: product_lines
WITH lots AS (
    SELECT product, quantity, amount::DOUBLE / quantity AS price, sum(quantity) OVER so_far - quantity AS low,
           lag(period) OVER so_far IS NULL AS is_first, lead(period) OVER so_far IS NULL AS is_last
    FROM (
        SELECT product, period, sum(quantity) AS quantity, sum(amount) AS amount
        FROM product_lines WHERE period IS NOT NULL GROUP BY ALL
    )
    WHERE quantity > 0 AND amount > 0
    WINDOW so_far AS (PARTITION BY product ORDER BY period)
), slips AS (
    SELECT *, upper(regexp_replace(description, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS product,
           regexp_replace(article, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code,
           regexp_replace(code, '\.0$', '') AS bare
    FROM material_issues
    WHERE product <> '' AND issued_on IS NOT NULL AND quantity IS NOT NULL
), ends AS (
    SELECT issue_id, product, unnest([used, used - quantity]) AS units, unnest([1, -1]) AS sign
    FROM (SELECT *, sum(quantity) OVER (PARTITION BY product ORDER BY issued_on, issue_id) AS used FROM slips)
), costs AS (
    SELECT issue_id, sum(sign * price * CASE WHEN units < low AND NOT is_first THEN 0
                                             WHEN units > low + quantity AND NOT is_last THEN quantity
                                             ELSE units - low END) AS cost
    FROM ends JOIN lots USING (product)
    GROUP BY issue_id
)
SELECT issue_id, date_trunc('month', issued_on)::DATE AS period, product,
       CASE WHEN regexp_matches(product, 'FOSFODESENGRASE|CHEMISA') THEN 'chemicals'
            WHEN regexp_matches(product, 'ROD HOLDER|DEFLECTOR|EQUIPO DE PINTURA') THEN 'equipment'
            ELSE 'paint' END AS category,
       CASE WHEN code <> '' THEN lpad(bare, greatest(length(bare), 6)::INT, '0') END AS article, quantity, cost
FROM slips LEFT JOIN costs USING (issue_id)
