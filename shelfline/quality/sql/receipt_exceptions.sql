-- Receipt lines that don't fit their order.
WITH receipt AS (
    SELECT *, sum(received_quantity) OVER line::BIGINT AS received_so_far
    FROM (SELECT DISTINCT * FROM stock_receipt_item)
    WINDOW line AS (PARTITION BY po_id, product_id ORDER BY received_datetime, receipt_id)
)
SELECT receipt_id, product_id, po_id,
       CASE WHEN store_id IS NULL THEN 'unknown_order'
            WHEN order_quantity IS NULL THEN 'not_ordered'
            WHEN received_datetime < order_datetime THEN 'before_order'
            WHEN received_so_far > order_quantity THEN 'over_delivery'
            WHEN status = 'CANCELLED' THEN 'cancelled_order' END AS finding,
       received_so_far
FROM receipt
LEFT JOIN purchase_order USING (po_id)
LEFT JOIN purchase_order_item USING (po_id, product_id)
WHERE finding IS NOT NULL
