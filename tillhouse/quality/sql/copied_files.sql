WITH files AS (
    SELECT source_file_path, count(*) AS row_count, min(ingestion_ts) AS loaded_at,
           list_sort(list([transaction_id, sale_date, customer_id, product_id, store_id,
                           quantity, discount, payment_method])) AS content
    FROM transactions_raw
    GROUP BY source_file_path
)
SELECT source_file_path, row_count, loaded_at,
       nullif(first(source_file_path) OVER equal_files, source_file_path) AS copy_of
FROM files
WINDOW equal_files AS (PARTITION BY content ORDER BY loaded_at, source_file_path)
