-- The price list with names.
SELECT product_id, product_name, supplier_id, supplier_name, supply_price
FROM supplier_product JOIN wholesaler USING (supplier_id) JOIN product USING (product_id)
