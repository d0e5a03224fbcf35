WITH changes AS (
    SELECT product_id, start_at AS changed_at,
           lag(unit_price) OVER (PARTITION BY product_id ORDER BY start_at) AS old_price,
           unit_price AS new_price
    FROM {{products_scd2}}
    QUALIFY old_price <> new_price
)
SELECT product_id, changed_at, old_price, new_price,
       coalesce(sum(quantity) FILTER (sale_date - changed_at::DATE BETWEEN -7 AND -1), 0)::BIGINT
           AS units_before,
       coalesce(sum(quantity) FILTER (sale_date - changed_at::DATE BETWEEN 0 AND 6), 0)::BIGINT
           AS units_after
FROM changes
LEFT JOIN {{dedup_transactions}} USING (product_id)
GROUP BY product_id, changed_at, old_price, new_price
