-- A province's 50 best sellers that one of its stores lacks.
WITH best AS (
    SELECT province, product_id, sum(quantity)::BIGINT AS province_quantity,
           row_number() OVER (PARTITION BY province ORDER BY sum(quantity) DESC, product_id)
               AS ranking
    FROM (SELECT DISTINCT * FROM sale_item)
    JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    JOIN chain_store USING (store_id)
    JOIN product USING (product_id)
    GROUP BY province, product_id
    QUALIFY ranking <= 50
)
SELECT store_id, province, product_id, ranking, province_quantity,
       if(stock_quantity IS NULL, 'not_listed', 'out_of_stock') AS gap
FROM chain_store JOIN best USING (province) LEFT JOIN inventory USING (store_id, product_id)
WHERE coalesce(stock_quantity, 0) <= 0
