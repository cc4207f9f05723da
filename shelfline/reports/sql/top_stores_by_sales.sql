-- The five stores whose tills charged the most.
SELECT store_id, store_name, province, city,
       sum(coalesce(total_amount, 0))::DECIMAL(38, 2) AS total_sales, count(*) AS sale_count
FROM (SELECT DISTINCT * FROM sale)
JOIN chain_store USING (store_id)
GROUP BY ALL
ORDER BY total_sales DESC, store_id
LIMIT 5
