-- uses: conform_production, article_master
SELECT article, count(*) AS row_count, count(DISTINCT customer_id) AS customers, coalesce(sum(m2), 0) AS m2,
       min(period) AS first_period, max(period) AS last_period
FROM conform_production ANTI JOIN article_master USING (article)
WHERE period IS NOT NULL AND customer_id IS NOT NULL AND article IS NOT NULL
GROUP BY article
