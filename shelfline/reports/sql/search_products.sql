-- Every listing of the products with milk in their name or brand.
SELECT product_id, product_name, brand.brand_name, specification, package_type,
       store_id, store_name, selling_price, stock_quantity
FROM inventory JOIN product USING (product_id) JOIN chain_store USING (store_id)
WHERE brand IS NOT NULL
  AND regexp_matches(concat_ws(' ', product_name, brand.brand_name), '[Mm][Ii][Ll][Kk]')
