-- A, B and C classes of each store's products by revenue.
WITH earned AS (
    SELECT store_id, product_id,
           sum(quantity * coalesce(unit_price, 0) - coalesce(discount_amount, 0)) AS revenue
    FROM (SELECT DISTINCT * FROM sale_item) JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    WHERE store_id IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
), cumulated AS (
    SELECT *, sum(revenue) OVER (PARTITION BY store_id) AS total,
           sum(revenue) OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS running
    FROM earned
)
SELECT store_id, product_id, revenue, running::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (running - revenue) * 5 < total * 4 THEN 'A'
            WHEN (running - revenue) * 20 < total * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM cumulated
