-- The outcome of each store's day of sales, appended to empty tables.
WITH line AS (
    SELECT sale_id, count(*) AS lines,
           count(*) = count(DISTINCT product_id) AND bool_and(coalesce(
               quantity > 0 AND unit_price > 0 AND discount_amount >= 0
               AND product_id IN (SELECT product_id FROM product), false)) AS sound
    FROM sale_item GROUP BY sale_id
), batch AS (
    SELECT store_id, sale_datetime::DATE AS sale_date, count(*) AS sales,
           coalesce(sum(lines), 0)::BIGINT AS lines,
           count(*) = count(DISTINCT sale_id) AND bool_and(coalesce(
               coalesce(sound, true) AND total_amount >= 0
               AND store_id IN (SELECT store_id FROM chain_store)
               AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM loyalty_member)),
               false)) AS accepted
    FROM sale LEFT JOIN line USING (sale_id)
    GROUP BY store_id, sale_date
)
SELECT store_id, sale_date, if(accepted, 'accepted', 'refused') AS outcome,
       if(accepted, sales, 0) AS sales_stored, if(accepted, lines, 0) AS lines_stored
FROM batch
