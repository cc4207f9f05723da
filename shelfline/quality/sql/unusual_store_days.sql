-- Store-days of the whole history that lie more than three deviations from the expected count.
WITH counted AS (
    SELECT store_id, sale_datetime::DATE AS sale_date, count(DISTINCT sale_id) AS n
    FROM sale SEMI JOIN chain_store USING (store_id)
    WHERE sale_date < '2025-03-24'
    GROUP BY ALL
), calendar AS (
    SELECT unnest(range(DATE '2024-11-04', DATE '2025-03-24', INTERVAL 1 DAY))::DATE AS sale_date
), daily AS (
    SELECT *, avg(n) OVER (PARTITION BY store_id) AS level
    FROM counted SEMI JOIN calendar USING (sale_date)
), store AS (
    SELECT DISTINCT store_id, level FROM daily
), judged AS (
    SELECT store_id, sale_date, coalesce(n, 0) AS n,
           coalesce(store.level, (SELECT avg(level) FROM store)) * coalesce(factor, 1) AS e
    FROM chain_store CROSS JOIN calendar
    LEFT JOIN store USING (store_id)
    LEFT JOIN (SELECT sale_date, sum(n) / sum(level) AS factor FROM daily GROUP BY ALL)
        USING (sale_date)
    LEFT JOIN daily USING (store_id, sale_date)
)
SELECT store_id, sale_date, n AS sale_count, e AS expected_count,
       sign(n - e) * sqrt(abs(2 * (n * ln(greatest(n, 1) / e) - n + e))) AS deviation
FROM judged
WHERE round(abs(deviation), 9) > 3
