-- uses: conform_production, article_master
SELECT DISTINCT period, article
FROM conform_production ANTI JOIN article_master USING (article)
WHERE period IS NOT NULL AND customer_id IS NOT NULL AND article IS NOT NULL
