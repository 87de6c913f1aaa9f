-- uses: conform_production, area_shares, article_master
WITH pools AS (
    SELECT period, arg_min(labour, row_id) FILTER (labour IS NOT NULL) AS pool FROM conform_production GROUP BY period
), costed AS (
    SELECT r.customer_id, r.period, share_of_month * pool AS by_area,
           CASE WHEN r.m2 > 0 AND unit_m2 > 0 AND line_speed > 0
                THEN r.m2::DOUBLE / unit_m2 / line_speed END AS line_time
    FROM conform_production r
    JOIN area_shares USING (row_id)
    JOIN pools ON pools.period = r.period
    LEFT JOIN article_master USING (article)
    WHERE share_of_month * pool IS NOT NULL
), respread AS (
    SELECT *, sum(by_area) FILTER (line_time IS NOT NULL) OVER w * line_time / sum(line_time) OVER w AS by_time
    FROM costed
    WINDOW w AS (PARTITION BY period)
)
SELECT customer_id, period, count(line_time) AS timed_rows, sum(by_area) AS labour_by_area,
       sum(coalesce(by_time, by_area)) AS labour_by_time
FROM respread
GROUP BY ALL
