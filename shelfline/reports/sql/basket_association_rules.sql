-- Support, confidence and lift of the pairs in at least 5 baskets and one basket in 2,000.
WITH line AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
           count(DISTINCT sale_id) OVER () AS total
    FROM (SELECT DISTINCT sale_id, product_id FROM sale_item WHERE quantity > 0)
)
SELECT a.product_id AS antecedent_id, b.product_id AS consequent_id, count(*) AS basket_count,
       count(*) / a.total AS support, count(*) / a.baskets AS confidence,
       (count(*) / a.baskets) / (b.baskets / a.total) AS lift
FROM line AS a
JOIN line AS b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.total
HAVING count(*) >= 5 AND count(*) * 2000 >= a.total
