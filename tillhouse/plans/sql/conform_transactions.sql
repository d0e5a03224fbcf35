SELECT transaction_id,
       {{parsed_date sale_date}} AS sale_date,
       customer_id, product_id, store_id,
       {{parsed_int quantity}} AS quantity,
       {{parsed_double discount}} AS discount,
       payment_method,
       snapshot_batch, ingestion_ts, source_file_path, source_file_name
FROM transactions_raw
