SELECT sale_date, region, payment_method,
       count(*) AS payment_count, sum(net_sales_amount) AS total_sales
FROM {{sales_fact}}
GROUP BY sale_date, region, payment_method
