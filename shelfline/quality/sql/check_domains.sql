-- Values outside their range.
WITH tested AS (
    SELECT 'loyalty_member' AS table_name, concat(customer_id) AS row_key,
           COLUMNS('^consent_') IN ('Y', 'N') FROM loyalty_member
    UNION ALL BY NAME
    SELECT 'supplier_product' AS table_name, concat(supplier_id, ':', product_id) AS row_key,
           COLUMNS(['supply_price']) > 0 FROM supplier_product
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, concat(store_id, ':', product_id) AS row_key,
           COLUMNS(['selling_price', 'reorder_quantity']) > 0,
           COLUMNS(['stock_quantity', 'reorder_level']) >= 0 FROM inventory
    UNION ALL BY NAME
    SELECT 'sale' AS table_name, concat(sale_id) AS row_key,
           COLUMNS(['total_amount']) >= 0 FROM sale
    UNION ALL BY NAME
    SELECT 'sale_item' AS table_name, concat(sale_id, ':', product_id) AS row_key,
           COLUMNS(['quantity', 'unit_price']) > 0, COLUMNS(['discount_amount']) >= 0 FROM sale_item
    UNION ALL BY NAME
    SELECT 'purchase_order' AS table_name, concat(po_id) AS row_key,
           COLUMNS(['status']) IN ('ORDERED', 'PARTIAL', 'FULFILLED', 'CANCELLED')
    FROM purchase_order
    UNION ALL BY NAME
    SELECT 'purchase_order_item' AS table_name, concat(po_id, ':', product_id) AS row_key,
           COLUMNS(['order_quantity']) > 0 FROM purchase_order_item
    UNION ALL BY NAME
    SELECT 'stock_receipt_item' AS table_name, concat(receipt_id, ':', product_id) AS row_key,
           COLUMNS(['received_quantity']) > 0 FROM stock_receipt_item
)
SELECT DISTINCT table_name, rule, row_key
FROM tested UNPIVOT (holds FOR rule IN (COLUMNS(* EXCLUDE (table_name, row_key))))
WHERE NOT holds
