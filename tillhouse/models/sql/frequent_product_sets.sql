-- Grows each frequent set by the greater products of the baskets that contain it.
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket,
           product_id
    FROM {{dedup_transactions}}
    WHERE quantity > 0 AND customer_id <> 'C00000000'
      AND store_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL
), occurrences(basket, products, basket_count) AS (
    SELECT basket, [product_id], 0::BIGINT FROM items
    UNION ALL
    SELECT basket, list_append(products, product_id),
           count(*) OVER (PARTITION BY products, product_id) AS n
    FROM occurrences
    JOIN items USING (basket)
    WHERE product_id > products[-1]
    QUALIFY n >= 5
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, basket_count,
       basket_count / (SELECT max(basket) FROM items) AS support
FROM (SELECT DISTINCT products, basket_count FROM occurrences WHERE len(products) > 1)
