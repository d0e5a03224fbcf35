WITH sales AS (
    SELECT * FROM {{sales_fact}} WHERE sale_date < DATE '2026-03-13'
), habits AS (
    SELECT customer_id, payment_method AS usual_payment
    FROM sales
    WHERE payment_method IS NOT NULL
    GROUP BY customer_id, payment_method
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method) = 1
)
SELECT customer_id, city, count(sale_date) AS sale_count, count(DISTINCT sale_date) AS active_days,
       (DATE '2026-03-13' - max(sale_date))::INT AS recency_days,
       sum(net_sales_amount) AS total_sales, usual_payment
FROM {{customers_current}}
LEFT JOIN sales USING (customer_id)
LEFT JOIN habits USING (customer_id)
GROUP BY customer_id, city, usual_payment
