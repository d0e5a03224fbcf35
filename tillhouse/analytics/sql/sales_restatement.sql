SELECT transaction_id,
       (o.sale_date, o.customer_id, o.product_id, o.store_id,
        o.quantity, o.discount, o.payment_method)
           IS DISTINCT FROM
       (n.sale_date, n.customer_id, n.product_id, n.store_id,
        n.quantity, n.discount, n.payment_method) AS corrected,
       o.unit_price IS DISTINCT FROM n.unit_price AS repriced,
       o.region IS DISTINCT FROM n.region AS moved,
       o.region AS old_region, n.region AS new_region,
       o.net_sales_amount AS old_net, n.net_sales_amount AS new_net
FROM {{sales_loaded_before '2026-02-01'}} AS o
JOIN {{sales_fact}} AS n USING (transaction_id)
WHERE corrected OR repriced OR moved
