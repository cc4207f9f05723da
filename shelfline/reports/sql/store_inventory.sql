-- Every store's shelves of branded products.
SELECT store_id, store_name, product_id, product_name, brand.brand_name, stock_quantity,
       selling_price, reorder_level, reorder_quantity, last_updated
FROM inventory JOIN chain_store USING (store_id) JOIN product USING (product_id)
WHERE brand IS NOT NULL
