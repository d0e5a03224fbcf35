WITH stored(table_name, id, at_time) AS (
    SELECT 'customers_source', customer_id, ingestion_ts FROM customers_raw
    UNION ALL SELECT 'products_source', product_id, ingestion_ts FROM products_raw
    UNION ALL SELECT 'stores_source', store_id, ingestion_ts FROM stores_raw
    UNION ALL SELECT 'transactions', transaction_id, ingestion_ts FROM {{dedup_transactions}}
    UNION ALL SELECT 'customers_scd2', customer_id, start_at FROM {{customers_scd2}}
    UNION ALL SELECT 'products_scd2', product_id, start_at FROM {{products_scd2}}
    UNION ALL SELECT 'stores_scd2', store_id, start_at FROM {{stores_scd2}}
)
SELECT table_name, count(at_time) AS row_count, count(DISTINCT id) AS key_count,
       count(at_time) - count(id) AS null_key_rows, max(at_time) AS newest
FROM unnest(['customers_source', 'products_source', 'stores_source', 'transactions',
             'customers_scd2', 'products_scd2', 'stores_scd2']) AS names(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
