SELECT *
FROM {{hash_customers}}
QUALIFY row_number() OVER (
    PARTITION BY customer_id, record_hash
    ORDER BY ingestion_ts DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
             gender DESC NULLS LAST, birth_date DESC NULLS LAST, city DESC NULLS LAST,
             join_date DESC NULLS LAST,
             snapshot_batch DESC, source_file_path DESC, source_file_name DESC
) = 1
