-- Rows and nulls per column of every table.
WITH filled AS (
    SELECT 'chain_store' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM chain_store
    UNION ALL BY NAME
    SELECT 'loyalty_member' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM loyalty_member
    UNION ALL BY NAME
    SELECT 'product' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM product
    UNION ALL BY NAME
    SELECT 'wholesaler' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM wholesaler
    UNION ALL BY NAME
    SELECT 'supplier_product' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM supplier_product
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM inventory
    UNION ALL BY NAME
    SELECT 'sale' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sale
    UNION ALL BY NAME
    SELECT 'sale_item' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sale_item
    UNION ALL BY NAME
    SELECT 'purchase_order' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM purchase_order
    UNION ALL BY NAME
    SELECT 'purchase_order_item' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM purchase_order_item
    UNION ALL BY NAME
    SELECT 'stock_receipt_item' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM stock_receipt_item
    UNION ALL BY NAME
    SELECT 'request_log' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM request_log
)
SELECT table_name, column_name, row_count, row_count - present AS null_count
FROM filled UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
