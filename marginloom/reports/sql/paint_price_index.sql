-- uses: product_lines
WITH bought AS (
    SELECT product, period, sum(amount)::DOUBLE AS amount, sum(quantity)::DOUBLE AS quantity,
           dense_rank() OVER (ORDER BY period) AS step
    FROM product_lines
    WHERE period IS NOT NULL AND category = 'paint' AND quantity > 0 AND amount > 0
    GROUP BY product, period
), links AS (
    SELECT n.period, count(o.product) AS products,
           sum(n.amount) FILTER (o.product IS NOT NULL) / sum(n.quantity * o.amount / o.quantity) AS link
    FROM bought n LEFT JOIN bought o ON o.product = n.product AND o.step = n.step - 1
    GROUP BY n.period
)
SELECT *, 100 * product(coalesce(link, 1)) OVER (ORDER BY period) AS price_index FROM links
