-- Typed stock corrections in the shape of inventory rows.
WITH stripped AS (
    SELECT DISTINCT * EXCLUDE (quantity_text, price_text),
           regexp_replace(COLUMNS(['quantity_text', 'price_text']),
                          '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
    FROM request_log WHERE request_type = 'inventory_update'
)
SELECT request_id, store_id, product_id,
       try_cast(regexp_extract(quantity_text, '^[+-]?\d{1,15}$') AS BIGINT) AS stock_quantity,
       try_cast(regexp_extract(price_text, '^[+-]?\d{1,15}(\.\d\d?)?$') AS DECIMAL(18, 2))
           AS selling_price,
       0::BIGINT AS reorder_level, NULL::BIGINT AS reorder_quantity,
       date_trunc('second', ts) AS last_updated,
       if(price_text IS NOT NULL AND selling_price IS NULL, ['selling_price'], [])
           || if(quantity_text IS NOT NULL AND stock_quantity IS NULL, ['stock_quantity'], [])
           AS failed_columns
FROM stripped
