SELECT unnest(['customers', 'products', 'stores']) AS entity_name,
       unnest([customer_id, product_id, store_id]) AS record_id,
       sale_date
FROM {{dedup_transactions}}
