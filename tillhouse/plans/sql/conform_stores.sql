SELECT store_id, store_name, city, region,
       snapshot_batch, ingestion_ts, source_file_path, source_file_name
FROM stores_raw
