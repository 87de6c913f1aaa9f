-- uses: article_detail
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY round(margin, 2) DESC, article))::INT AS place,
       article, m2, margin
FROM article_detail
WHERE article IS NOT NULL AND margin IS NOT NULL
QUALIFY place <= 5
