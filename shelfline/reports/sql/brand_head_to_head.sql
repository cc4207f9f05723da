-- The number of stores in which the challenger outsold the incumbent.
SELECT count(*) AS store_count
FROM (
    SELECT store_id
    FROM (SELECT DISTINCT * FROM sale_item)
    JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    JOIN chain_store USING (store_id)
    JOIN product USING (product_id)
    GROUP BY store_id
    HAVING sum(if(brand.brand_name = 'Zelvique', quantity, 0))
         > sum(if(brand.brand_name = 'Korvanthe', quantity, 0))
)
