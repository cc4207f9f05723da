-- Units and revenue per category, with everything beneath it.
WITH RECURSIVE entry AS (
    SELECT * FROM (SELECT product_id, unnest(categories, recursive := true) FROM product)
    WHERE category_id IS NOT NULL
), belongs AS (
    SELECT product_id, category_id FROM entry
    UNION
    SELECT product_id, parent_category_id
    FROM belongs
    JOIN (SELECT DISTINCT category_id, parent_category_id FROM entry) USING (category_id)
)
SELECT category_id, category_name, count(DISTINCT product_id) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * coalesce(unit_price, 0) - coalesce(discount_amount, 0)), 0)
           AS revenue
FROM (SELECT category_id, min(category_name) AS category_name FROM entry GROUP BY ALL)
JOIN belongs USING (category_id)
LEFT JOIN (SELECT DISTINCT * FROM sale_item) USING (product_id)
GROUP BY category_id, category_name
