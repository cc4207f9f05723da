-- Prices more than twice, or less than half, the product's lower median.
SELECT store_id, product_id, selling_price,
       quantile_disc(selling_price, 0.5) OVER listings AS typical_price,
       count(*) OVER listings AS store_count
FROM inventory
WINDOW listings AS (PARTITION BY product_id)
QUALIFY store_count >= 3
    AND (selling_price > 2::BIGINT * typical_price OR 2::BIGINT * selling_price < typical_price)
