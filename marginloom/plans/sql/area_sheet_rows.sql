-- uses: typed_cells
WITH headers AS (
    SELECT file_path, stripped AS name, min(col_no) AS col_no
    FROM typed_cells
    WHERE sheet = 'SUP_PINTADA' AND row_no = 0
      AND stripped IN ('ARTICULO', 'DESCRIPCIÓN', 'CLIENTE', 'NOMBRE', 'TOTAL SUP.')
    GROUP BY file_path, stripped
    QUALIFY count(*) OVER (PARTITION BY file_path) = 5
)
SELECT file_path, row_no,
       coalesce(trunc(max(number) FILTER (name = 'ARTICULO'))::BIGINT, 0)::VARCHAR AS article,
       max(cell_value) FILTER (name = 'DESCRIPCIÓN') AS description,
       regexp_replace(max(cell_value) FILTER (name = 'CLIENTE'), '\.0$', '') AS customer_code,
       max(cell_value) FILTER (name = 'NOMBRE') AS customer,
       max(number) FILTER (name = 'TOTAL SUP.') AS m2
FROM typed_cells JOIN headers USING (file_path, col_no)
WHERE sheet = 'SUP_PINTADA' AND row_no > 0 AND cell_value IS NOT NULL
GROUP BY file_path, row_no
