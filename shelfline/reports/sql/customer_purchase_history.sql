-- The lines of every sale made with a card.
SELECT customer_id, sale_id, sale_datetime, store_name, product_id, product_name,
       quantity, unit_price, total_amount
FROM (SELECT DISTINCT * FROM sale_item)
JOIN (SELECT DISTINCT * FROM sale WHERE customer_id IS NOT NULL) USING (sale_id)
JOIN chain_store USING (store_id)
JOIN product USING (product_id)
