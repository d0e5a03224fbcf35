SELECT {{batch_label source_file_path}} AS snapshot_batch, entity_name,
       count(DISTINCT source_file_path) AS file_count, sum(row_count)::BIGINT AS row_count,
       min(ingestion_ts) AS first_loaded, max(ingestion_ts) AS last_loaded
FROM {{file_loads}}
GROUP BY ALL
