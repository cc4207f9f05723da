-- Quintile scores of recency, frequency and spend.
WITH member AS (
    SELECT customer_id, DATE '2025-03-24' - max(sale_datetime)::DATE AS recency_days,
           count(*) AS sale_count, sum(coalesce(total_amount, 0)) AS total_spend
    FROM (SELECT DISTINCT * FROM sale) SEMI JOIN loyalty_member USING (customer_id)
    WHERE sale_datetime < '2025-03-24'
    GROUP BY customer_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY sale_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS monetary_score
FROM member
