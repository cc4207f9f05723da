-- Keys that occur more than once.
SELECT table_name, 'primary_key' AS rule, row_key, count(*) AS row_count
FROM (
    SELECT 'chain_store' AS table_name, concat(store_id) AS row_key FROM chain_store
    UNION ALL SELECT 'loyalty_member', concat(customer_id) FROM loyalty_member
    UNION ALL SELECT 'product', concat(product_id) FROM product
    UNION ALL SELECT 'wholesaler', concat(supplier_id) FROM wholesaler
    UNION ALL SELECT 'supplier_product', concat(supplier_id, ':', product_id) FROM supplier_product
    UNION ALL SELECT 'inventory', concat(store_id, ':', product_id) FROM inventory
    UNION ALL SELECT 'sale', concat(sale_id) FROM sale
    UNION ALL SELECT 'sale_item', concat(sale_id, ':', product_id) FROM sale_item
    UNION ALL SELECT 'purchase_order', concat(po_id) FROM purchase_order
    UNION ALL SELECT 'purchase_order_item', concat(po_id, ':', product_id) FROM purchase_order_item
    UNION ALL SELECT 'stock_receipt_item', concat(receipt_id, ':', product_id)
              FROM stock_receipt_item
    UNION ALL SELECT 'request_log', concat(request_id) FROM request_log
)
GROUP BY table_name, row_key
HAVING count(*) > 1
