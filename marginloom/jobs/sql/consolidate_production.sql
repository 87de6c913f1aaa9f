-- uses: area_sheet_rows, detect_header_row, revenue_by_customer, workbook_labour
SELECT file_path, row_no,
       try_strptime(regexp_extract(regexp_extract(file_path, '[^/]*$'), '\d{2}-\d{4}'), '%m-%Y')::DATE AS period,
       article, description, customer_code, customer, m2, coalesce(revenue, 0) AS revenue, labour
FROM area_sheet_rows
JOIN detect_header_row USING (file_path)
JOIN workbook_labour USING (file_path)
LEFT JOIN revenue_by_customer USING (file_path, customer_code)
WHERE regexp_extract(file_path, '[^/]*$') GLOB 'ER_*-*_SUPERFICIE.XLS*'
  AND customer_col IS NOT NULL AND malbec_col IS NOT NULL AND neto_col IS NOT NULL
