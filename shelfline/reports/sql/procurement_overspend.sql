-- Monthly spend per store, and its excess over the lowest prices.
WITH offer AS (
    SELECT *, supply_price - min(supply_price) OVER (PARTITION BY product_id) AS excess
    FROM supplier_product WHERE supply_price > 0
)
SELECT store_id, date_trunc('month', order_datetime)::DATE AS order_month,
       count(*) AS line_count, count(*) - count(supply_price) AS unpriced_lines,
       coalesce(sum(order_quantity * supply_price), 0)::DECIMAL(38, 2) AS spend,
       coalesce(sum(order_quantity * excess), 0)::DECIMAL(38, 2) AS overspend
FROM purchase_order_item
JOIN purchase_order USING (po_id)
LEFT JOIN offer USING (supplier_id, product_id)
WHERE order_quantity > 0 AND status IS DISTINCT FROM 'CANCELLED'
GROUP BY store_id, order_month
