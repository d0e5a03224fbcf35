SELECT customer_id, first_name, last_name, gender,
       {{parsed_date birth_date}} AS birth_date,
       city,
       {{parsed_date join_date}} AS join_date,
       snapshot_batch, ingestion_ts, source_file_path, source_file_name
FROM customers_raw
