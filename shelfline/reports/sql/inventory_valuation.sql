-- Each store's stock at selling price and at cost.
WITH cost AS (
    SELECT product_id, min(supply_price) AS price
    FROM supplier_product WHERE supply_price > 0 GROUP BY ALL
)
SELECT store_id, count(*) AS listing_count, sum(units)::BIGINT AS stock_units,
       sum(units * selling_price)::DECIMAL(38, 2) AS retail_value,
       sum(units * coalesce(price, 0))::DECIMAL(38, 2) AS cost_value,
       sum(if(price IS NULL, units, 0))::BIGINT AS uncosted_units
FROM (SELECT *, greatest(stock_quantity, 0) AS units FROM inventory)
LEFT JOIN cost USING (product_id)
GROUP BY store_id
