SELECT transaction_id, sale_date, customer_id, product_id, store_id, quantity, discount,
       payment_method, unit_price
FROM {{dedup_transactions}}
LEFT JOIN {{products_current}} USING (product_id)
