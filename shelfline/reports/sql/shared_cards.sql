-- Cards that moved to another province within 15 minutes.
WITH used AS (
    SELECT customer_id, sale_datetime,
           province <> lag(province) OVER card
               AND sale_datetime <= lag(sale_datetime) OVER card + INTERVAL 15 MINUTE AS hopped
    FROM (SELECT DISTINCT * FROM sale) JOIN chain_store USING (store_id)
    WHERE customer_id IS NOT NULL AND province IS NOT NULL
    WINDOW card AS (PARTITION BY customer_id ORDER BY sale_datetime, sale_id)
)
SELECT customer_id, count(*) AS sale_count, count(*) FILTER (hopped) AS hop_count,
       max(sale_datetime) FILTER (hopped) AS last_hop
FROM used
GROUP BY customer_id
HAVING hop_count > 0
