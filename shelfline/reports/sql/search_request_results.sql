-- What each logged keyword finds.
WITH keyword AS (
    SELECT search_text, count(DISTINCT request_id) AS request_count,
           '%' || translate(search_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               || '%' AS pattern
    FROM request_log
    WHERE request_type = 'search' AND search_text IS NOT NULL
    GROUP BY search_text
), named AS (
    SELECT product_id,
           translate(unnest([product_name, brand.brand_name]),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM product WHERE brand IS NOT NULL
), hit AS (
    SELECT *
    FROM (SELECT DISTINCT search_text, product_id FROM keyword JOIN named ON name LIKE pattern)
    JOIN inventory USING (product_id)
    SEMI JOIN chain_store USING (store_id)
)
SELECT search_text, request_count, count(product_id) AS listing_count,
       count(DISTINCT product_id) AS product_count,
       count(*) FILTER (stock_quantity > 0) AS in_stock_count, min(selling_price) AS lowest_price
FROM keyword LEFT JOIN hit USING (search_text)
GROUP BY search_text, request_count
