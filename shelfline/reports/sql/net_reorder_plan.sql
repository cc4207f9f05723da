-- Shelves that stay low even with the goods on order, and their one cheapest supplier.
WITH received AS (
    SELECT po_id, product_id, sum(received_quantity) AS units
    FROM (SELECT DISTINCT * FROM stock_receipt_item) GROUP BY ALL
), awaited AS (
    SELECT store_id, product_id, sum(greatest(order_quantity - coalesce(units, 0), 0)) AS due
    FROM purchase_order_item
    LEFT JOIN received USING (po_id, product_id)
    JOIN purchase_order USING (po_id)
    WHERE status IN ('ORDERED', 'PARTIAL')
    GROUP BY ALL
), offer AS (
    SELECT * FROM supplier_product SEMI JOIN wholesaler USING (supplier_id)
    WHERE supply_price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY supply_price, supplier_id) = 1
)
SELECT store_id, product_id, stock_quantity, coalesce(due, 0)::BIGINT AS on_order,
       reorder_quantity AS order_quantity, supplier_id, supply_price
FROM inventory LEFT JOIN awaited USING (store_id, product_id) LEFT JOIN offer USING (product_id)
WHERE reorder_quantity > 0 AND stock_quantity + coalesce(due, 0) <= reorder_level
