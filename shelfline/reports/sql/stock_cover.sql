-- Days of cover per shelf, at the pace of the last 28 days.
WITH moved AS (
    SELECT store_id, product_id, max(sale_datetime) AS last_sold,
           sum(quantity) FILTER (sale_datetime >= '2025-02-24') AS units
    FROM (SELECT DISTINCT * FROM sale_item) JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    WHERE sale_datetime < '2025-03-24'
    GROUP BY ALL
)
SELECT store_id, product_id, stock_quantity, coalesce(units, 0)::BIGINT AS recent_units, last_sold,
       CASE WHEN units > 0 THEN greatest(stock_quantity, 0) * 28 / units END AS days_of_cover,
       stock_quantity > 0 AND coalesce(last_sold < '2025-02-24', true) AS is_dead
FROM inventory LEFT JOIN moved USING (store_id, product_id)
