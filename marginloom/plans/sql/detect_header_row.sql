-- uses: typed_cells
SELECT file_path, coalesce(marked_row, 0) AS header_row, marked_row IS NOT NULL AS marker_found,
       min(col_no) FILTER (row_no = coalesce(marked_row, 0) AND stripped = 'CLIENTE') AS customer_col,
       min(col_no) FILTER (row_no = coalesce(marked_row, 0) AND stripped = 'MALBEC') AS malbec_col,
       min(col_no) FILTER (row_no = coalesce(marked_row, 0) AND stripped = 'NETO') AS neto_col
FROM (
    SELECT *, min(CASE WHEN contains(upper(cell_value), 'MALBEC') THEN row_no END) OVER (PARTITION BY file_path)
              AS marked_row
    FROM typed_cells
    WHERE sheet = 'ESTADO_DE_RESULTADO'
)
GROUP BY file_path, marked_row
