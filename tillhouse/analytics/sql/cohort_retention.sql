WITH members AS (
    SELECT customer_id, date_trunc('month', join_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {{customers_current}}
    WHERE join_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM members
JOIN {{dedup_transactions}} USING (customer_id)
WHERE sale_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
