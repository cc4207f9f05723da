-- The 20 products with the most units sold in each province.
SELECT province,
       row_number() OVER (PARTITION BY province ORDER BY sum(quantity) DESC, product_id) AS ranking,
       product_id, product_name, sum(quantity)::BIGINT AS total_quantity
FROM (SELECT DISTINCT * FROM sale_item)
JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
JOIN chain_store USING (store_id)
JOIN product USING (product_id)
GROUP BY province, product_id, product_name
QUALIFY ranking <= 20
