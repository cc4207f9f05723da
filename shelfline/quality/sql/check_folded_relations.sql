-- Missing ids and names, repeats and conflicts among the nested entries.
WITH entry (table_name, column_name, row_key, id, name, parent) AS (
    SELECT 'chain_store', 'retailer', store_id, retailer.retailer_id, retailer.retailer_name, NULL
    FROM chain_store WHERE retailer IS NOT NULL
    UNION ALL
    SELECT 'product', 'brand', product_id, brand.brand_id, brand.brand_name, NULL
    FROM product WHERE brand IS NOT NULL
    UNION ALL
    SELECT 'product', 'categories', product_id, c.category_id, c.category_name, c.parent_category_id
    FROM (SELECT product_id, unnest(categories) AS c FROM product)
    UNION ALL
    SELECT 'wholesaler', 'brand_ids', supplier_id, unnest(brand_ids), '', NULL FROM wholesaler
), judged AS (
    SELECT *, [
        if(id IS NULL, 'null_id', NULL),
        if(name IS NULL, 'null_name', NULL),
        if(count(id) OVER (PARTITION BY column_name, row_key, id) > 1, 'repeated', NULL),
        if(id NOTNULL AND count(DISTINCT (name, parent)) OVER (PARTITION BY column_name, id) > 1,
           'conflict', NULL)
    ] AS rules
    FROM entry
)
SELECT DISTINCT table_name, column_name, rule, row_key::VARCHAR AS row_key
FROM (SELECT *, unnest(rules) AS rule FROM judged)
WHERE rule IS NOT NULL
