-- uses: typed_supplier_lines
SELECT doc_no, day AS doc_date, date_trunc('month', day)::DATE AS period, description,
       CASE WHEN regexp_matches(upper(description), 'FOSFODESENGRASE|CHEMISA') THEN 'chemicals'
            WHEN regexp_matches(upper(description), 'ROD HOLDER|DEFLECTOR|EQUIPO DE PINTURA') THEN 'equipment'
            ELSE 'paint' END AS category,
       coalesce(quantity, 0) AS quantity, coalesce(amount, 0) AS amount, loaded_at
FROM typed_supplier_lines
