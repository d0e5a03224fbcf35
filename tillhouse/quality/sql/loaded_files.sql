SELECT entity_name, source_file_path, sum(row_count)::BIGINT AS row_count,
       count(DISTINCT ingestion_ts) AS load_times
FROM {{file_loads}}
GROUP BY entity_name, source_file_path
