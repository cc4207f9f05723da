-- Every product's three leading companions.
WITH line AS (SELECT DISTINCT * FROM sale_item SEMI JOIN product USING (product_id))
SELECT own.product_id,
       row_number() OVER (
           PARTITION BY own.product_id ORDER BY sum(other.quantity) DESC, other.product_id
       ) AS ranking,
       other.product_id AS companion_id,
       sum(other.quantity)::BIGINT AS together_quantity, count(*) AS sale_count
FROM line AS own
JOIN line AS other ON other.sale_id = own.sale_id AND other.product_id <> own.product_id
GROUP BY own.product_id, other.product_id
QUALIFY ranking <= 3
