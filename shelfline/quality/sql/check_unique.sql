-- Products that share a barcode.
SELECT 'product' AS table_name, 'barcode' AS rule, product_id::VARCHAR AS row_key, barcode
FROM product
WHERE barcode IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY barcode) > 1
