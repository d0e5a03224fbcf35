WITH totals AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, region, product_id,
           sum(quantity)::BIGINT AS units, sum(net_sales_amount) AS total_sales
    FROM {{sales_fact}}
    WHERE sale_date IS NOT NULL AND net_sales_amount IS NOT NULL
    GROUP BY ALL
)
SELECT sale_month, region,
       (row_number() OVER (
           PARTITION BY sale_month, region ORDER BY round(total_sales, 2) DESC, product_id
       ))::INT AS place,
       product_id, units, total_sales
FROM totals
QUALIFY place <= 10
