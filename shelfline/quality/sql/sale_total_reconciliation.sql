-- Sales whose header and lines disagree.
WITH summed AS (
    SELECT sale_id,
           sum(quantity * coalesce(unit_price, 0) - coalesce(discount_amount, 0)) AS line_total
    FROM (SELECT DISTINCT * FROM sale_item) GROUP BY ALL
)
SELECT sale_id,
       CASE WHEN sale_datetime IS NULL THEN 'no_header'
            WHEN line_total IS NULL THEN 'no_lines'
            WHEN total_amount IS NULL THEN 'no_total'
            WHEN total_amount <> line_total THEN 'mismatch' END AS finding,
       total_amount AS header_total, line_total, total_amount - line_total AS difference
FROM (SELECT DISTINCT * FROM sale) FULL JOIN summed USING (sale_id)
WHERE finding IS NOT NULL
