-- Orders whose stored status differs from what their receipts imply.
WITH line AS (
    SELECT po_id, product_id, order_quantity, coalesce(sum(received_quantity), 0) AS received
    FROM purchase_order_item
    LEFT JOIN (SELECT DISTINCT * FROM stock_receipt_item) USING (po_id, product_id)
    GROUP BY ALL
)
SELECT po_id, status AS stored_status,
       CASE WHEN bool_and(received >= order_quantity) THEN 'FULFILLED'
            WHEN bool_or(received > 0) THEN 'PARTIAL'
            ELSE 'ORDERED' END AS derived_status,
       count(*) FILTER (received < order_quantity) AS open_lines,
       sum(greatest(order_quantity - received, 0))::BIGINT AS outstanding_units
FROM line JOIN purchase_order USING (po_id)
WHERE status IS DISTINCT FROM 'CANCELLED'
GROUP BY po_id, status
HAVING status IS DISTINCT FROM derived_status
