-- uses: customer_ranking
SELECT year, customer_id, row_number() OVER so_far AS place, margin,
       CASE WHEN sum(margin) OVER whole > 0 THEN sum(margin) OVER so_far / sum(margin) OVER whole END
           AS cumulative_margin_share,
       CASE WHEN sum(m2) OVER whole > 0 THEN (sum(m2) OVER so_far)::DOUBLE / (sum(m2) OVER whole)::DOUBLE END
           AS cumulative_m2_share
FROM customer_ranking
WHERE margin IS NOT NULL
WINDOW whole AS (PARTITION BY year), so_far AS (PARTITION BY year ORDER BY round(margin, 2) DESC, customer_id)
