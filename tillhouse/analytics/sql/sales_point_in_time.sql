WITH transactions AS (SELECT *, sale_date + TIME '12:00' AS noon FROM {{dedup_transactions}})
SELECT transaction_id, sale_date, customer_id, t.product_id, t.store_id, region, quantity,
       unit_price, discount, payment_method,
       quantity * unit_price AS gross_sales_amount,
       quantity * unit_price - coalesce(discount, 0) AS net_sales_amount
FROM transactions AS t
LEFT JOIN {{products_scd2}} AS p
    ON t.product_id = p.product_id AND p.start_at <= noon AND noon < coalesce(p.end_at, 'infinity')
LEFT JOIN {{stores_scd2}} AS s
    ON t.store_id = s.store_id AND s.start_at <= noon AND noon < coalesce(s.end_at, 'infinity')
