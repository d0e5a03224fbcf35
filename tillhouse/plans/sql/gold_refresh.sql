SELECT 'sales' AS table_name, count(*) AS row_count, count(*) - count(region) AS null_region_rows,
       sum(net_sales_amount) AS amount
FROM {{sales_fact}}
UNION ALL
SELECT 'region_highest_sales', count(*), count(*) - count(region), sum(total_sales)
FROM {{region_highest_sales}}
UNION ALL
SELECT 'payment_preference', count(*), count(*) - count(region), sum(total_sales)
FROM {{payment_preference}}
UNION ALL SELECT 'customers_current', count(*), NULL, NULL FROM {{customers_current}}
UNION ALL SELECT 'products_current', count(*), NULL, NULL FROM {{products_current}}
UNION ALL SELECT 'stores_current', count(*), count(*) - count(region), NULL FROM {{stores_current}}
