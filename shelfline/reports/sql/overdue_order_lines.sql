-- Open order lines that are still short after twice their supplier's median wait, or the chain's.
WITH receipt AS (SELECT DISTINCT * FROM stock_receipt_item), delivered AS (
    SELECT supplier_id, po_id, min(epoch(received_datetime - order_datetime)) AS seconds
    FROM purchase_order JOIN receipt USING (po_id)
    WHERE received_datetime >= order_datetime AND status IS DISTINCT FROM 'CANCELLED'
    GROUP BY ALL
), line AS (
    SELECT po_id, product_id,
           (order_quantity - coalesce(sum(received_quantity), 0))::BIGINT AS outstanding_units
    FROM purchase_order_item LEFT JOIN receipt USING (po_id, product_id)
    GROUP BY po_id, product_id, order_quantity
)
SELECT po_id, product_id, store_id, supplier_id, outstanding_units,
       waited / 86400 AS waited_days, usual / 86400 AS usual_days, stock_quantity
FROM line
JOIN (SELECT *, epoch(TIMESTAMP '2025-03-24' - order_datetime) AS waited FROM purchase_order)
    USING (po_id)
JOIN (SELECT supplier_id,
             coalesce(median(seconds), (SELECT median(seconds) FROM delivered), 0) AS usual
      FROM (SELECT DISTINCT supplier_id FROM purchase_order) LEFT JOIN delivered USING (supplier_id)
      GROUP BY supplier_id) USING (supplier_id)
LEFT JOIN inventory USING (store_id, product_id)
WHERE status IN ('ORDERED', 'PARTIAL') AND outstanding_units > 0 AND waited > 2 * usual
