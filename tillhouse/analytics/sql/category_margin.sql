WITH sales AS (
    SELECT *, net_sales_amount IS NOT NULL AND cost_price IS NOT NULL AS costed
    FROM {{sales_fact}}
    LEFT JOIN {{products_current}} USING (product_id)
)
SELECT date_trunc('month', sale_date)::DATE AS sale_month, category, sub_category,
       count(*) AS sale_count,
       count(*) FILTER (costed) AS costed_count,
       sum(net_sales_amount) FILTER (costed) AS net_sales,
       sum(quantity * cost_price) FILTER (costed) AS cost_of_goods,
       net_sales - cost_of_goods AS gross_margin
FROM sales
GROUP BY sale_month, category, sub_category
