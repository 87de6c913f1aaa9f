-- uses: conform_production, article_master
SELECT row_id, article, r.customer_id, m.entries IS NOT NULL AS known, m.customer_id AS master_customer_id,
       coalesce(r.customer_id <> m.customer_id, false) AS other_owner
FROM conform_production r LEFT JOIN article_master m USING (article)
