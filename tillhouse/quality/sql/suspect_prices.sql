WITH judged AS (
  SELECT product_id, category, unit_price, cost_price,
         exp(avg(ln(if(unit_price > 0 AND isfinite(unit_price), unit_price, NULL)))
             OVER (PARTITION BY category)) AS typical_price,
         CASE WHEN unit_price IS NULL THEN 'missing'
              WHEN unit_price <= 0 OR NOT isfinite(unit_price) THEN 'invalid'
              WHEN unit_price > typical_price * 100 THEN 'outlier'
              WHEN unit_price * 100 < typical_price THEN 'outlier'
              WHEN unit_price < cost_price THEN 'below_cost' END AS verdict
  FROM {{products_current}}
)
SELECT judged.*, count(sales.product_id) AS sale_count, sum(net_sales_amount) AS net_sales
FROM judged LEFT JOIN {{sales_fact}} AS sales ON sales.product_id = judged.product_id
WHERE verdict IS NOT NULL
GROUP BY ALL
