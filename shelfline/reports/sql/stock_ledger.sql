-- Daily movements and closing stock per shelf.
WITH movement AS (
    SELECT store_id, product_id, sale_datetime::DATE AS movement_date, 0 AS gain, quantity AS loss
    FROM (SELECT DISTINCT * FROM sale_item) JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    UNION ALL
    SELECT store_id, product_id, received_datetime::DATE, received_quantity, 0
    FROM (SELECT DISTINCT * FROM stock_receipt_item) JOIN purchase_order USING (po_id)
)
SELECT store_id, product_id, movement_date,
       sum(gain)::BIGINT AS units_received, sum(loss)::BIGINT AS units_sold,
       (stock_quantity - sum(sum(gain - loss)) OVER shelf
            + sum(sum(gain - loss)) OVER (shelf ORDER BY movement_date))::BIGINT AS closing_stock
FROM movement JOIN inventory USING (store_id, product_id)
GROUP BY store_id, product_id, movement_date, stock_quantity
WINDOW shelf AS (PARTITION BY store_id, product_id)
