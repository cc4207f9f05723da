-- Stocked shelves whose silence has a chance below 1%, going by all sales since their first.
SELECT store_id, product_id, stock_quantity, count(DISTINCT sale_id) AS sale_count,
       DATE '2025-03-23' - max(sale_datetime)::DATE AS silent_days,
       pow(1 - silent_days / (DATE '2025-03-24' - min(sale_datetime)::DATE), sale_count - 1)
           AS chance
FROM sale_item JOIN sale USING (sale_id) JOIN inventory USING (store_id, product_id)
WHERE quantity > 0 AND stock_quantity > 0 AND sale_datetime < '2025-03-24'
GROUP BY store_id, product_id, stock_quantity
HAVING chance < 0.01
