SELECT product_id, product_name, category, sub_category,
       {{parsed_double unit_price}} AS unit_price,
       {{parsed_double cost_price}} AS cost_price,
       snapshot_batch, ingestion_ts, source_file_path, source_file_name
FROM products_raw
