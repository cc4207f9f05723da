-- Low shelves with every known supplier that asks the product's lowest price.
WITH cheapest AS (
    SELECT * FROM supplier_product
    QUALIFY rank() OVER (PARTITION BY product_id ORDER BY supply_price) = 1
)
SELECT store_id, store_name, product_id, product_name, stock_quantity, reorder_level,
       reorder_quantity, supplier_id, supplier_name, supply_price
FROM inventory
JOIN cheapest USING (product_id)
JOIN product USING (product_id)
JOIN chain_store USING (store_id)
JOIN wholesaler USING (supplier_id)
WHERE stock_quantity <= reorder_level
