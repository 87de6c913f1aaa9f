-- uses: keyed_entries
SELECT article, description, customer_id, unit_m2, line_speed, count(*) OVER (PARTITION BY article) AS entries
FROM keyed_entries
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY article)
