SELECT entity_name, record_id AS orphan_id, count(*) AS transaction_count,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM {{key_uses}}
ANTI JOIN {{delivered_keys}} USING (entity_name, record_id)
GROUP BY entity_name, record_id
