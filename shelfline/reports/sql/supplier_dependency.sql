-- Revenue at risk and switching cost per supplier, over the last 28 days.
WITH leader AS (
    SELECT product_id, supplier_id, lead(supply_price) OVER offers - supply_price AS step_up
    FROM supplier_product SEMI JOIN wholesaler USING (supplier_id)
    WHERE supply_price > 0
    WINDOW offers AS (PARTITION BY product_id ORDER BY supply_price, supplier_id)
    QUALIFY row_number() OVER offers = 1
), line AS (
    SELECT *, quantity * coalesce(unit_price, 0) - coalesce(discount_amount, 0) AS revenue
    FROM (SELECT DISTINCT * FROM sale_item) JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    WHERE sale_datetime::DATE BETWEEN '2025-02-24' AND '2025-03-23'
)
SELECT supplier_id, count(DISTINCT product_id) AS cheapest_products,
       count(DISTINCT product_id) FILTER (step_up IS NULL) AS sole_products,
       coalesce(sum(revenue) FILTER (step_up IS NULL), 0) AS revenue_at_risk,
       coalesce(sum(quantity * step_up), 0) AS switching_cost
FROM leader LEFT JOIN line USING (product_id)
GROUP BY supplier_id
