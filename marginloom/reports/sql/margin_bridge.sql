-- uses: customer_ranking
SELECT n.year, n.customer_id, n.margin - o.margin AS margin_change,
       (n.m2 - o.m2) * o.margin_per_m2 AS volume_effect,
       (n.revenue / n.m2 - o.revenue / o.m2) * n.m2 AS price_effect,
       ((o.revenue - o.margin) / o.m2 - (n.revenue - n.margin) / n.m2) * n.m2 AS cost_effect,
       o.margin_rank - n.margin_rank AS rank_change
FROM customer_ranking n JOIN customer_ranking o ON o.customer_id = n.customer_id AND o.year = n.year - 1
WHERE n.m2 > 0 AND o.m2 > 0
