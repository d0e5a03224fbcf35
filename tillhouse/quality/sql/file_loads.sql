SELECT entity_name, source_file_path, string_split(source_file_path, '/')[-1] AS file_name,
       ingestion_ts, count(*) AS row_count
FROM (
    SELECT 'customers' AS entity_name, source_file_path, ingestion_ts FROM customers_raw
    UNION ALL SELECT 'products', source_file_path, ingestion_ts FROM products_raw
    UNION ALL SELECT 'stores', source_file_path, ingestion_ts FROM stores_raw
    UNION ALL SELECT 'transactions', source_file_path, ingestion_ts FROM transactions_raw
)
GROUP BY ALL
