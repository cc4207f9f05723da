-- Monthly revenue per store, city, province and chain.
SELECT sale_month,
       CASE grouping(province, city, store_id)
            WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'province' ELSE 'chain'
       END AS rollup_level,
       province, city, store_id, count(*) AS sale_count,
       sum(coalesce(total_amount, 0))::DECIMAL(38, 2) AS total_sales,
       count(DISTINCT store_id) AS store_count
FROM (SELECT DISTINCT *, date_trunc('month', sale_datetime)::DATE AS sale_month FROM sale)
JOIN chain_store USING (store_id)
GROUP BY sale_month, ROLLUP (province, city, store_id)
