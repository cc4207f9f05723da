-- The least-squares line of log weekly units on log weekly price, per product.
WITH weekly AS (
    SELECT product_id, date_trunc('week', sale_datetime), sum(quantity) AS units,
           sum(quantity * unit_price)::DOUBLE / sum(quantity) AS price
    FROM (SELECT DISTINCT * FROM sale_item) JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    WHERE quantity > 0 AND unit_price > 0
    GROUP BY ALL
), fitted AS (
    SELECT product_id, count(*) AS week_count, regr_slope(ln(units), ln(price)) AS slope,
           regr_intercept(ln(units), ln(price)) AS constant
    FROM weekly
    GROUP BY product_id
    HAVING count(*) >= 8 AND max(price) > 1.001 * min(price)
)
SELECT product_id, week_count, if(abs(slope) < 1e-9, 0, slope) AS elasticity,
       if(abs(constant) < 1e-9, 0, constant) AS intercept
FROM fitted
