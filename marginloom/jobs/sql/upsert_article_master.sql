-- uses: keyed_entries
SELECT article, entry_id, description, customer_id, unit_m2, line_speed, loaded_at,
       min(loaded_at) OVER (PARTITION BY article) AS first_loaded_at
FROM keyed_entries
QUALIFY row_number() OVER (PARTITION BY article ORDER BY loaded_at DESC, entry_id DESC) = 1
