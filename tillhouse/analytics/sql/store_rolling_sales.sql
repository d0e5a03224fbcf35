WITH days AS (
    SELECT store_id, sale_date, sum(net_sales_amount) AS amount
    FROM {{sales_fact}}
    WHERE store_id IS NOT NULL AND sale_date IS NOT NULL AND net_sales_amount IS NOT NULL
    GROUP BY store_id, sale_date
)
SELECT d.store_id, d.sale_date,
       sum(e.amount) FILTER (e.sale_date = d.sale_date) AS day_sales,
       sum(e.amount) FILTER (e.sale_date >= d.sale_date - 6) AS week_sales,
       sum(e.amount) FILTER (e.sale_date >= date_trunc('month', d.sale_date)) AS month_to_date,
       sum(e.amount) FILTER (e.sale_date = d.sale_date - 7) AS week_ago_sales
FROM days AS d
JOIN days AS e ON e.store_id = d.store_id AND e.sale_date BETWEEN d.sale_date - 31 AND d.sale_date
GROUP BY d.store_id, d.sale_date
