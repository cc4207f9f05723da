-- Ids, in columns and in lists, that point to no parent.
WITH category AS (SELECT product_id, unnest(categories, recursive := true) FROM product),
parent AS (
    SELECT 'store_id' AS rule, store_id AS id FROM chain_store
    UNION ALL SELECT 'customer_id', customer_id FROM loyalty_member
    UNION ALL SELECT 'product_id', product_id FROM product
    UNION ALL SELECT 'supplier_id', supplier_id FROM wholesaler
    UNION ALL SELECT 'sale_id', sale_id FROM sale
    UNION ALL SELECT 'po_id', po_id FROM purchase_order
    UNION ALL SELECT 'brand_ids', brand.brand_id FROM product
    UNION ALL SELECT 'categories', category_id FROM category
), child AS (
    SELECT 'supplier_product' AS table_name, concat(supplier_id, ':', product_id) AS row_key,
           supplier_id, product_id FROM supplier_product
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, concat(store_id, ':', product_id) AS row_key,
           store_id, product_id FROM inventory
    UNION ALL BY NAME
    SELECT 'sale' AS table_name, concat(sale_id) AS row_key, store_id, customer_id FROM sale
    UNION ALL BY NAME
    SELECT 'sale_item' AS table_name, concat(sale_id, ':', product_id) AS row_key,
           sale_id, product_id FROM sale_item
    UNION ALL BY NAME
    SELECT 'purchase_order' AS table_name, concat(po_id) AS row_key,
           store_id, supplier_id FROM purchase_order
    UNION ALL BY NAME
    SELECT 'purchase_order_item' AS table_name, concat(po_id, ':', product_id) AS row_key,
           po_id, product_id FROM purchase_order_item
    UNION ALL BY NAME
    SELECT 'stock_receipt_item' AS table_name, concat(receipt_id, ':', product_id) AS row_key,
           po_id, product_id FROM stock_receipt_item
    UNION ALL BY NAME
    SELECT 'wholesaler' AS table_name, concat(supplier_id) AS row_key,
           unnest(brand_ids) AS brand_ids FROM wholesaler
    UNION ALL BY NAME
    SELECT 'product' AS table_name, concat(product_id) AS row_key,
           parent_category_id AS categories FROM category
)
SELECT DISTINCT table_name, rule, row_key
FROM (FROM child UNPIVOT (id FOR rule IN (COLUMNS(* EXCLUDE (table_name, row_key)))))
ANTI JOIN parent USING (rule, id)
