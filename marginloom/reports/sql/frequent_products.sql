-- uses: product_lines
SELECT category, product, (sum(count(*)) OVER (PARTITION BY category))::BIGINT AS category_lines,
       count(*) AS estimated_lines
FROM product_lines
GROUP BY category, product
QUALIFY 100 * estimated_lines >= category_lines
