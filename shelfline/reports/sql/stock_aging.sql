-- Each stocked shelf's units traced to its newest receipts.
WITH receipt AS (
    SELECT store_id, product_id, received_quantity,
           DATE '2025-03-24' - received_datetime::DATE AS age,
           sum(received_quantity) OVER (
               PARTITION BY store_id, product_id ORDER BY received_datetime DESC, receipt_id
           ) AS since
    FROM (SELECT DISTINCT * FROM stock_receipt_item) JOIN purchase_order USING (po_id)
    WHERE received_quantity > 0 AND received_datetime < '2025-03-24'
), layer AS (
    SELECT store_id, product_id, age,
           received_quantity - greatest(since - stock_quantity, 0) AS units
    FROM receipt JOIN inventory USING (store_id, product_id)
    WHERE units > 0
)
SELECT store_id, product_id, stock_quantity,
       (stock_quantity - coalesce(sum(units), 0))::BIGINT AS untraced_units,
       coalesce(sum(units) FILTER (age > 60), 0)::BIGINT AS stale_units,
       max(age) AS oldest_days, sum(units * age) / sum(units) AS mean_days
FROM inventory LEFT JOIN layer USING (store_id, product_id)
WHERE stock_quantity > 0
GROUP BY store_id, product_id, stock_quantity
