-- uses: keyed_entries
WITH counted AS (
    SELECT * FROM keyed_entries QUALIFY entry_id = max(entry_id) OVER (PARTITION BY article, loaded_at)
), openers AS (
    SELECT * FROM counted
    WINDOW w AS (PARTITION BY article ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1
         OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
         OR unit_m2 IS DISTINCT FROM lag(unit_m2) OVER w
         OR line_speed IS DISTINCT FROM lag(line_speed) OVER w
)
SELECT article, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY article ORDER BY loaded_at) AS valid_to,
       customer_id, unit_m2, line_speed
FROM openers
