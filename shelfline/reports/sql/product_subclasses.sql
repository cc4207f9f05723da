-- Each branded product's first subtype and the attributes of all its subtypes.
SELECT product_id, product_name, brand.brand_name,
       CASE WHEN food_beverage IS NOT NULL THEN 'FoodBeverageProduct'
            WHEN daily_goods IS NOT NULL THEN 'DailyGoodsProduct'
            WHEN health IS NOT NULL THEN 'HealthProduct'
            ELSE 'GeneralProduct' END AS product_subclass,
       food_beverage.expiration_date, daily_goods.material, health.health_product_type
FROM product
WHERE brand IS NOT NULL
