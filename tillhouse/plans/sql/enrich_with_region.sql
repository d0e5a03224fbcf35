SELECT transaction_id, sale_date, customer_id, product_id, store_id, quantity, discount,
       payment_method, region
FROM {{dedup_transactions}}
LEFT JOIN {{stores_current}} USING (store_id)
