-- The values of the column by which each table is laid out.
WITH laid_out (table_name, layout_column, row_count, value_count, min_value, max_value) AS (
    SELECT 'chain_store', 'store_id', count(*), count(DISTINCT id), min(id), max(id)
    FROM (SELECT store_id AS id FROM chain_store)
    UNION ALL
    SELECT 'loyalty_member', 'customer_id', count(*), count(DISTINCT id), min(id), max(id)
    FROM (SELECT customer_id AS id FROM loyalty_member)
    UNION ALL
    SELECT 'product', 'product_id', count(*), count(DISTINCT id), min(id), max(id)
    FROM (SELECT product_id AS id FROM product)
    UNION ALL
    SELECT 'wholesaler', 'supplier_id', count(*), count(DISTINCT id), min(id), max(id)
    FROM (SELECT supplier_id AS id FROM wholesaler)
    UNION ALL
    SELECT 'supplier_product', 'supplier_id', count(*), count(DISTINCT id), min(id), max(id)
    FROM (SELECT supplier_id AS id FROM supplier_product)
    UNION ALL
    SELECT 'inventory', 'store_id', count(*), count(DISTINCT id), min(id), max(id)
    FROM (SELECT store_id AS id FROM inventory)
    UNION ALL
    SELECT 'sale', 'store_id', count(*), count(DISTINCT id), min(id), max(id)
    FROM (SELECT store_id AS id FROM sale)
    UNION ALL
    SELECT 'sale_item', 'sale_id', count(*), count(DISTINCT id), min(id), max(id)
    FROM (SELECT sale_id AS id FROM sale_item)
    UNION ALL
    SELECT 'purchase_order', 'supplier_id', count(*), count(DISTINCT id), min(id), max(id)
    FROM (SELECT supplier_id AS id FROM purchase_order)
    UNION ALL
    SELECT 'purchase_order_item', 'po_id', count(*), count(DISTINCT id), min(id), max(id)
    FROM (SELECT po_id AS id FROM purchase_order_item)
    UNION ALL
    SELECT 'stock_receipt_item', 'receipt_id', count(*), count(DISTINCT id), min(id), max(id)
    FROM (SELECT receipt_id AS id FROM stock_receipt_item)
)
FROM laid_out
