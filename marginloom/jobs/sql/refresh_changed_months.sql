-- uses: profitability, conform_production, classify_supplier_lines
WITH arrivals AS (
    SELECT period, loaded_at FROM conform_production
    UNION ALL
    SELECT period, loaded_at FROM classify_supplier_lines
)
SELECT *, period IN (SELECT period FROM arrivals WHERE period IS NOT NULL AND loaded_at >= TIMESTAMP '2025-07-01')
          AS refreshed
FROM profitability
