-- The known brands in each supplier's list.
SELECT supplier_id, supplier_name, brand_id, min(brand.brand_name) AS brand_name
FROM (SELECT supplier_id, supplier_name, unnest(brand_ids) AS brand_id FROM wholesaler)
JOIN product ON brand.brand_id = brand_id
GROUP BY ALL
