-- uses: typed_cells
SELECT layout, count(*) AS workbooks, min(file_path) AS example_path
FROM (
    SELECT file_path, string_agg(replace(lower(stripped), ' ', '_'), '|' ORDER BY col_no) AS layout
    FROM typed_cells
    WHERE sheet = 'SUP_PINTADA' AND row_no = 0 AND stripped <> '' AND NOT starts_with(stripped, 'Unnamed')
    GROUP BY file_path
)
GROUP BY layout
