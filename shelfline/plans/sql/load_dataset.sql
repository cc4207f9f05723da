-- How many rows of each table are repeats, are refused and are loaded.
WITH good_chain_store AS (
    FROM chain_store WHERE store_name IS NOT NULL AND retailer IS NOT NULL
), good_loyalty_member AS (
    FROM loyalty_member
    WHERE customer_name IS NOT NULL AND coalesce(COLUMNS('^consent_'), 'N') IN ('Y', 'N')
), good_product AS (
    FROM product WHERE product_name IS NOT NULL AND brand IS NOT NULL
    QUALIFY barcode IS NULL OR product_id = min(product_id) OVER (PARTITION BY barcode)
), good_wholesaler AS (
    FROM wholesaler WHERE supplier_name IS NOT NULL
), good_supplier_product AS (
    FROM supplier_product
    SEMI JOIN good_wholesaler USING (supplier_id) SEMI JOIN good_product USING (product_id)
    WHERE supply_price > 0
), good_inventory AS (
    FROM inventory
    SEMI JOIN good_chain_store USING (store_id) SEMI JOIN good_product USING (product_id)
    WHERE stock_quantity >= 0 AND selling_price > 0 AND reorder_level >= 0 AND reorder_quantity > 0
), good_sale AS (
    SELECT DISTINCT * FROM sale SEMI JOIN good_chain_store USING (store_id)
    WHERE total_amount >= 0
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM good_loyalty_member))
), good_sale_item AS (
    SELECT DISTINCT * FROM sale_item
    SEMI JOIN good_sale USING (sale_id) SEMI JOIN good_product USING (product_id)
    WHERE quantity > 0 AND unit_price > 0 AND discount_amount >= 0
), good_purchase_order AS (
    FROM purchase_order
    SEMI JOIN good_chain_store USING (store_id) SEMI JOIN good_wholesaler USING (supplier_id)
    WHERE status IN ('ORDERED', 'PARTIAL', 'FULFILLED', 'CANCELLED')
), good_purchase_order_item AS (
    FROM purchase_order_item
    SEMI JOIN good_purchase_order USING (po_id) SEMI JOIN good_product USING (product_id)
    WHERE order_quantity > 0
), good_stock_receipt_item AS (
    SELECT DISTINCT * FROM stock_receipt_item
    SEMI JOIN good_purchase_order USING (po_id) SEMI JOIN good_product USING (product_id)
    WHERE received_quantity > 0
), counted (table_name, rows_read, distinct_rows, rows_loaded) AS (
    SELECT 'chain_store', count(*), count(DISTINCT (store_id)),
           (SELECT count(*) FROM good_chain_store) FROM chain_store
    UNION ALL
    SELECT 'loyalty_member', count(*), count(DISTINCT (customer_id)),
           (SELECT count(*) FROM good_loyalty_member) FROM loyalty_member
    UNION ALL
    SELECT 'product', count(*), count(DISTINCT (product_id)),
           (SELECT count(*) FROM good_product) FROM product
    UNION ALL
    SELECT 'wholesaler', count(*), count(DISTINCT (supplier_id)),
           (SELECT count(*) FROM good_wholesaler) FROM wholesaler
    UNION ALL
    SELECT 'supplier_product', count(*), count(DISTINCT (supplier_id, product_id)),
           (SELECT count(*) FROM good_supplier_product) FROM supplier_product
    UNION ALL
    SELECT 'inventory', count(*), count(DISTINCT (store_id, product_id)),
           (SELECT count(*) FROM good_inventory) FROM inventory
    UNION ALL
    SELECT 'sale', count(*), count(DISTINCT (sale_id)),
           (SELECT count(*) FROM good_sale) FROM sale
    UNION ALL
    SELECT 'sale_item', count(*), count(DISTINCT (sale_id, product_id)),
           (SELECT count(*) FROM good_sale_item) FROM sale_item
    UNION ALL
    SELECT 'purchase_order', count(*), count(DISTINCT (po_id)),
           (SELECT count(*) FROM good_purchase_order) FROM purchase_order
    UNION ALL
    SELECT 'purchase_order_item', count(*), count(DISTINCT (po_id, product_id)),
           (SELECT count(*) FROM good_purchase_order_item) FROM purchase_order_item
    UNION ALL
    SELECT 'stock_receipt_item', count(*), count(DISTINCT (receipt_id, product_id)),
           (SELECT count(*) FROM good_stock_receipt_item) FROM stock_receipt_item
)
SELECT table_name, rows_read, rows_read - distinct_rows AS rows_repeated,
       distinct_rows - rows_loaded AS rows_quarantined, rows_loaded
FROM counted
