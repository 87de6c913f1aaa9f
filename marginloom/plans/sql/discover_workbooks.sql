SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
       try_strptime(regexp_extract(file_name, '\d{2}-\d{4}'), '%m-%Y')::DATE AS period,
       octet_length(content) AS size_bytes
FROM workbook_files
WHERE file_name GLOB 'ER_*-*_SUPERFICIE.XLS*'
