-- Every supplier's order lines with the units received so far.
WITH received AS (
    SELECT po_id, product_id, sum(received_quantity)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM stock_receipt_item) GROUP BY ALL
)
SELECT supplier_id, po_id, order_datetime, status, store_name, product_id, product_name,
       order_quantity, coalesce(units, 0) AS received_quantity
FROM purchase_order_item
LEFT JOIN received USING (po_id, product_id)
JOIN purchase_order USING (po_id)
JOIN product USING (product_id)
JOIN chain_store USING (store_id)
