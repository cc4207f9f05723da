-- Weekly retention by week of first purchase.
WITH active AS (
    SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM (SELECT DISTINCT customer_id, date_trunc('week', sale_datetime)::DATE AS week FROM sale)
    SEMI JOIN loyalty_member USING (customer_id)
), cohort AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY ALL
)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since, count(*) AS active_members,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohort USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
