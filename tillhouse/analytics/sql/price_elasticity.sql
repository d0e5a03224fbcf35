WITH observations AS (
    SELECT product_id,
           ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM {{sales_point_in_time}}
    WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT unit_price) OVER product > 1
)
SELECT category, count(DISTINCT product_id) AS product_count, count(*) AS sale_count,
       sum(x * y) / sum(x * x) AS elasticity
FROM observations
JOIN {{products_current}} USING (product_id)
GROUP BY category
