-- uses: typed_cells
SELECT file_path, label_row,
       coalesce(sum(number) FILTER (is_statement AND row_no = label_row AND col_no IN (2, 3)), 0) AS labour
FROM (
    SELECT *, sheet = 'ESTADO_DE_RESULTADO' AS is_statement,
           min(CASE WHEN sheet = 'ESTADO_DE_RESULTADO' AND col_no = 0 AND upper(stripped) = 'MOD' THEN row_no END)
               OVER (PARTITION BY file_path) AS label_row
    FROM typed_cells
)
GROUP BY file_path, label_row
