-- Sale lines with their share of the charged total, from the rounded running share in cents.
WITH line AS (
    SELECT *, coalesce(quantity * coalesce(unit_price, 0)::DECIMAL(38, 2), 0)
              - coalesce(discount_amount, 0) AS line_amount,
           (greatest(line_amount, 0) * 100)::HUGEINT AS cents
    FROM (SELECT DISTINCT * FROM sale) LEFT JOIN (SELECT DISTINCT * FROM sale_item) USING (sale_id)
), weighed AS (
    SELECT *, if(sum(cents) OVER (PARTITION BY sale_id) > 0, cents, 1) AS weight FROM line
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY sale_id) AS whole,
           sum(weight) OVER (PARTITION BY sale_id ORDER BY product_id) AS part,
           2 * (abs(total_amount) * 100)::HUGEINT AS doubled
    FROM weighed
)
SELECT sale_id, product_id, sale_datetime::DATE AS sale_date, store_id, store_name, province,
       customer_id, product_name, brand.brand_name, coalesce(quantity, 0) AS quantity, line_amount,
       (sign(total_amount) * ((doubled * part + whole) // (2 * whole)
           - (doubled * (part - weight) + whole) // (2 * whole)))::DECIMAL(18) * 0.01
           AS charged_amount
FROM running LEFT JOIN chain_store USING (store_id) LEFT JOIN product USING (product_id)
