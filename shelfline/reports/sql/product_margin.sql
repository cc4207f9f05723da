-- Monthly revenue and margin per product.
WITH sold AS (
    SELECT product_id, date_trunc('month', sale_datetime)::DATE AS sale_month,
           sum(quantity)::BIGINT AS total_quantity,
           sum(coalesce(discount_amount, 0)) AS discounts,
           sum(quantity * coalesce(unit_price, 0) - coalesce(discount_amount, 0)) AS revenue
    FROM (SELECT DISTINCT * FROM sale_item) JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    GROUP BY ALL
), offer AS (
    SELECT product_id, min(supply_price) AS price
    FROM supplier_product WHERE supply_price > 0 GROUP BY ALL
)
SELECT sold.*, (total_quantity * price)::DECIMAL(38, 2) AS cost,
       (revenue - total_quantity * price)::DECIMAL(38, 2) AS margin
FROM sold LEFT JOIN offer USING (product_id)
