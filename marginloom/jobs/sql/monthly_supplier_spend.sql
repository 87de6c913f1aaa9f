-- uses: classify_supplier_lines
WITH sums AS (
    SELECT period,
           coalesce(sum(quantity) FILTER (category = 'paint'), 0) AS paint_qty,
           coalesce(sum(amount) FILTER (category = 'paint'), 0) AS paint,
           coalesce(sum(quantity) FILTER (category = 'chemicals'), 0) AS chemicals_qty,
           coalesce(sum(amount) FILTER (category = 'chemicals'), 0) AS chemicals,
           coalesce(sum(amount) FILTER (category = 'equipment'), 0) AS equipment
    FROM classify_supplier_lines
    WHERE period IS NOT NULL
    GROUP BY period
)
-- Half to even, without leaving decimals: half a cent above an even cent is cut off.
SELECT period,
       CAST(CASE WHEN abs(COLUMNS(* EXCLUDE period)) % 0.02 = 0.005 THEN trunc(COLUMNS(* EXCLUDE period), 2)
                 ELSE round(COLUMNS(* EXCLUDE period), 2) END AS DECIMAL(38,2))
FROM sums
