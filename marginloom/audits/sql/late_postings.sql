-- uses: classify_supplier_lines
SELECT *, sum(amount) OVER (PARTITION BY period ORDER BY months_late) AS amount_to_date
FROM (
    SELECT period, greatest(date_diff('month', period, loaded_at::DATE), 0)::INT AS months_late,
           count(*) AS line_count, sum(amount) AS amount
    FROM classify_supplier_lines
    WHERE period IS NOT NULL AND category IN ('paint', 'chemicals')
    GROUP BY ALL
)
