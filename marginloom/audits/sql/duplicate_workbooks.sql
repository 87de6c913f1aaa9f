SELECT file_path, first_value(file_path) OVER (PARTITION BY content ORDER BY modified_at, file_path) AS original_path,
       count(*) OVER (PARTITION BY content) AS copies
FROM workbook_files
WHERE octet_length(content) > 0
QUALIFY copies > 1
