-- Fill rate and median delivery time per supplier.
WITH receipt AS (SELECT DISTINCT * FROM stock_receipt_item), line AS (
    SELECT po_id, product_id, order_quantity,
           least(greatest(coalesce(sum(received_quantity), 0), 0), order_quantity) AS filled
    FROM purchase_order_item LEFT JOIN receipt USING (po_id, product_id)
    WHERE order_quantity > 0
    GROUP BY po_id, product_id, order_quantity
), placed AS (
    SELECT supplier_id, po_id,
           (SELECT sum(order_quantity) FROM line WHERE line.po_id = o.po_id) AS ordered,
           (SELECT sum(filled) FROM line WHERE line.po_id = o.po_id) AS filled,
           (SELECT epoch(min(received_datetime) - o.order_datetime) / 3600 FROM receipt
            WHERE receipt.po_id = o.po_id AND received_datetime >= o.order_datetime) AS lead_hours
    FROM purchase_order AS o
    WHERE status IS DISTINCT FROM 'CANCELLED'
)
SELECT supplier_id, supplier_name, count(po_id) AS order_count,
       coalesce(sum(ordered), 0)::BIGINT AS ordered_units,
       coalesce(sum(filled), 0)::BIGINT AS filled_units,
       sum(filled) / sum(ordered) AS fill_rate, median(lead_hours) AS median_lead_hours
FROM wholesaler LEFT JOIN placed USING (supplier_id)
GROUP BY supplier_id, supplier_name
