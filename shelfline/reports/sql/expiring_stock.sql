-- Food in stock that expires by 31 March 2025.
SELECT store_id, product_id, product_name, food_beverage.expiration_date,
       food_beverage.expiration_date - DATE '2025-03-24' AS days_left, stock_quantity,
       (stock_quantity * selling_price)::DECIMAL(38, 2) AS retail_value
FROM inventory JOIN product USING (product_id)
WHERE stock_quantity > 0 AND food_beverage.expiration_date <= '2025-03-31'
