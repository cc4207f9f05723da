-- Nulls in required columns.
WITH tested AS (
    SELECT 'chain_store' AS table_name, concat(store_id) AS row_key,
           COLUMNS(['store_id', 'store_name', 'retailer']) IS NULL FROM chain_store
    UNION ALL BY NAME
    SELECT 'loyalty_member' AS table_name, concat(customer_id) AS row_key,
           COLUMNS(['customer_id', 'customer_name']) IS NULL FROM loyalty_member
    UNION ALL BY NAME
    SELECT 'product' AS table_name, concat(product_id) AS row_key,
           COLUMNS(['product_id', 'product_name', 'brand']) IS NULL FROM product
    UNION ALL BY NAME
    SELECT 'wholesaler' AS table_name, concat(supplier_id) AS row_key,
           COLUMNS(['supplier_id', 'supplier_name']) IS NULL FROM wholesaler
    UNION ALL BY NAME
    SELECT 'supplier_product' AS table_name, concat(supplier_id, ':', product_id) AS row_key,
           COLUMNS(*) IS NULL FROM supplier_product
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, concat(store_id, ':', product_id) AS row_key,
           COLUMNS(* EXCLUDE last_updated) IS NULL FROM inventory
    UNION ALL BY NAME
    SELECT 'sale' AS table_name, concat(sale_id) AS row_key,
           COLUMNS(* EXCLUDE customer_id) IS NULL FROM sale
    UNION ALL BY NAME
    SELECT 'sale_item' AS table_name, concat(sale_id, ':', product_id) AS row_key,
           COLUMNS(*) IS NULL FROM sale_item
    UNION ALL BY NAME
    SELECT 'purchase_order' AS table_name, concat(po_id) AS row_key,
           COLUMNS(*) IS NULL FROM purchase_order
    UNION ALL BY NAME
    SELECT 'purchase_order_item' AS table_name, concat(po_id, ':', product_id) AS row_key,
           COLUMNS(*) IS NULL FROM purchase_order_item
    UNION ALL BY NAME
    SELECT 'stock_receipt_item' AS table_name, concat(receipt_id, ':', product_id) AS row_key,
           COLUMNS(*) IS NULL FROM stock_receipt_item
)
SELECT DISTINCT table_name, rule, row_key
FROM tested UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (table_name, row_key))))
WHERE broken
