SELECT *
FROM {{conform_transactions}}
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingestion_ts DESC, sale_date DESC NULLS LAST, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST, store_id DESC NULLS LAST, quantity DESC NULLS LAST,
             discount DESC NULLS LAST, payment_method DESC NULLS LAST,
             snapshot_batch DESC, source_file_path DESC, source_file_name DESC
) = 1
