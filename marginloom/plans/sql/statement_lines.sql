-- uses: typed_cells, detect_header_row
SELECT *, malbec::DECIMAL(38,4) + neto AS amount
FROM (
    SELECT file_path, row_no,
           regexp_replace(max(cell_value) FILTER (col_no = customer_col), '\.0$', '') AS customer_code,
           coalesce(max(number) FILTER (col_no = malbec_col), 0) AS malbec,
           coalesce(max(number) FILTER (col_no = neto_col), 0) AS neto
    FROM typed_cells JOIN detect_header_row USING (file_path)
    WHERE sheet = 'ESTADO_DE_RESULTADO' AND row_no > header_row AND cell_value IS NOT NULL
      AND customer_col IS NOT NULL AND malbec_col IS NOT NULL AND neto_col IS NOT NULL
      AND col_no IN (customer_col, malbec_col, neto_col)
    GROUP BY file_path, row_no
)
