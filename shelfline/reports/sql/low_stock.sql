-- Shelves at or below their reorder level.
SELECT store_id, store_name, product_id, product_name,
       stock_quantity, reorder_level, reorder_quantity
FROM inventory JOIN chain_store USING (store_id) JOIN product USING (product_id)
WHERE stock_quantity <= reorder_level
