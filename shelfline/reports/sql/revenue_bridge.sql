-- Each store's change in revenue between the last two periods of 28 days, split by cause.
WITH sold AS (
    SELECT store_id, product_id, sale_datetime >= '2025-02-24' AS is_later, sum(quantity) AS units,
           sum(quantity * coalesce(unit_price, 0) - coalesce(discount_amount, 0)) AS revenue,
           revenue::DOUBLE / units AS price
    FROM (SELECT DISTINCT * FROM sale_item)
    JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    SEMI JOIN chain_store USING (store_id)
    WHERE quantity > 0 AND sale_datetime::DATE BETWEEN '2025-01-27' AND '2025-03-23'
    GROUP BY store_id, product_id, is_later
)
SELECT store_id, coalesce(sum(earlier.revenue), 0) AS earlier_revenue,
       coalesce(sum((later.units - earlier.units) * earlier.price), 0) AS volume_effect,
       coalesce(sum((later.price - earlier.price) * later.units), 0) AS price_effect,
       sum(if(earlier.units IS NULL, later.revenue, 0)) AS gained_products,
       sum(if(later.units IS NULL, -earlier.revenue, 0)) AS lost_products,
       coalesce(sum(later.revenue), 0) AS later_revenue
FROM (FROM sold WHERE NOT is_later) AS earlier
FULL JOIN (FROM sold WHERE is_later) AS later USING (store_id, product_id)
GROUP BY store_id
