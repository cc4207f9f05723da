-- Ordered, received and remaining units per order line.
WITH received AS (
    SELECT po_id, product_id, sum(received_quantity)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM stock_receipt_item) GROUP BY ALL
)
SELECT po_id, status, store_name, supplier_name, product_id, product_name, order_quantity,
       coalesce(units, 0) AS received_quantity,
       order_quantity - coalesce(units, 0) AS remaining_quantity
FROM purchase_order_item
LEFT JOIN received USING (po_id, product_id)
JOIN purchase_order USING (po_id)
JOIN product USING (product_id)
JOIN chain_store USING (store_id)
JOIN wholesaler USING (supplier_id)
