-- Runs of sale lines at one price, per shelf.
WITH line AS (
    SELECT store_id, product_id, unit_price, sale_datetime,
           row_number() OVER shelf AS place, lag(unit_price) OVER shelf AS previous,
           count(*) OVER (PARTITION BY store_id, product_id) AS lines
    FROM (SELECT DISTINCT * FROM sale_item) JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    WHERE unit_price > 0 AND store_id IS NOT NULL
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY sale_datetime, sale_id)
)
SELECT store_id, product_id, row_number() OVER shelf AS period_number, unit_price,
       sale_datetime AS valid_from, lead(sale_datetime) OVER shelf AS valid_to,
       coalesce(lead(place) OVER shelf, lines + 1) - place AS line_count
FROM line
WHERE unit_price IS DISTINCT FROM previous
WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY place)
