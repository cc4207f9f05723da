-- The three products bought in the largest quantity with milk, summed over pairs of lines.
WITH line AS (SELECT * FROM (SELECT DISTINCT * FROM sale_item) JOIN product USING (product_id))
SELECT other.product_id, other.product_name, sum(other.quantity)::BIGINT AS together_quantity
FROM line AS anchor
JOIN line AS other ON other.sale_id = anchor.sale_id AND other.product_id <> anchor.product_id
WHERE regexp_matches(anchor.product_name, '[Mm][Ii][Ll][Kk]')
GROUP BY ALL
ORDER BY together_quantity DESC, other.product_id
LIMIT 3
