-- Every branded product's card.
WITH listed AS (
    SELECT product_id, string_agg(name, ', ' ORDER BY id, name) AS names
    FROM (
        SELECT DISTINCT product_id, entry.category_id AS id, entry.category_name AS name
        FROM (SELECT product_id, unnest(categories) AS entry FROM product)
    )
    WHERE id IS NOT NULL AND name IS NOT NULL
    GROUP BY product_id
)
SELECT product_id, product_name, barcode, brand.brand_name, specification, package_type,
       names AS categories,
       CASE WHEN food_beverage IS NOT NULL THEN 'FoodBeverageProduct'
            WHEN daily_goods IS NOT NULL THEN 'DailyGoodsProduct'
            WHEN health IS NOT NULL THEN 'HealthProduct'
            ELSE 'GeneralProduct' END AS product_subclass,
       food_beverage.expiration_date, daily_goods.material, health.health_product_type
FROM product LEFT JOIN listed USING (product_id)
WHERE brand IS NOT NULL
