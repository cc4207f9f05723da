-- Reorder levels from 56 days of demand and the mean delivery time.
WITH daily AS (
    SELECT store_id, product_id, sale_datetime::DATE, sum(quantity) AS units
    FROM (SELECT DISTINCT * FROM sale_item) JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    WHERE sale_datetime::DATE BETWEEN '2025-01-27' AND '2025-03-23'
    GROUP BY ALL
), demand AS (
    SELECT store_id, product_id, sum(units) / 56 AS mean,
           sqrt(56 * sum(units * units) - sum(units) * sum(units)) / 56 AS deviation
    FROM daily GROUP BY ALL
), delivery AS (
    SELECT product_id, avg(epoch(received_datetime - order_datetime)) / 86400 AS lead_days
    FROM (SELECT DISTINCT * FROM stock_receipt_item) JOIN purchase_order USING (po_id)
    WHERE order_datetime <= received_datetime
    GROUP BY ALL
)
SELECT store_id, product_id, reorder_level, coalesce(mean, 0) AS daily_mean,
       coalesce(deviation, 0) AS daily_deviation, lead_days,
       daily_mean * lead_days + 1.65 * daily_deviation * sqrt(lead_days) AS proposed_level
FROM inventory LEFT JOIN demand USING (store_id, product_id) LEFT JOIN delivery USING (product_id)
