-- uses: conform_production, monthly_supplier_spend
WITH weighted AS (
    SELECT row_id, period, m2, sign(paint + chemicals) AS direction, (abs(paint + chemicals) * 100)::HUGEINT AS cents,
           (m2::DECIMAL(38,4) * 10000)::HUGEINT AS units
    FROM conform_production JOIN monthly_supplier_spend USING (period)
    WHERE m2 > 0
), shares AS (
    SELECT *, cents * units // sum(units) OVER w AS whole, cents * units % sum(units) OVER w AS remainder
    FROM weighted
    WINDOW w AS (PARTITION BY period)
), topped_up AS (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY remainder DESC, row_id)
              <= cents - sum(whole) OVER (PARTITION BY period) AS gets_spare
    FROM shares
)
SELECT row_id, period, m2, (direction * (whole + gets_spare::INT))::DECIMAL(36,0) * 0.01 AS materials
FROM topped_up
