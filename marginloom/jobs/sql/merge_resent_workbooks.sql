SELECT * FROM production_rows
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
