SELECT CASE grouping(sale_month, region, store_id)
           WHEN 0 THEN 'store' WHEN 1 THEN 'region' WHEN 3 THEN 'month' ELSE 'total'
       END AS grain,
       sale_month, region, store_id,
       count(*) AS sale_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS units, sum(net_sales_amount) AS total_sales
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM {{sales_fact}})
GROUP BY ROLLUP (sale_month, region, store_id)
HAVING count(*) > 0
