SELECT 'customers' AS entity_name, customer_id AS record_id, ingestion_ts FROM customers_raw
UNION ALL SELECT 'products', product_id, ingestion_ts FROM products_raw
UNION ALL SELECT 'stores', store_id, ingestion_ts FROM stores_raw
