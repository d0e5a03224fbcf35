SELECT sale_date, region, sum(net_sales_amount) AS total_sales
FROM {{sales_fact}}
GROUP BY sale_date, region
