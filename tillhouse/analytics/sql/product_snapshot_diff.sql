WITH history AS {{products_scd2}}, old_state AS (
    FROM history WHERE start_at <= '2025-12-01' AND coalesce(end_at > '2025-12-01', true)
), new_state AS (
    FROM history WHERE start_at <= '2026-03-01' AND coalesce(end_at > '2026-03-01', true)
), compared AS (
    SELECT product_id, o.start_at IS NULL AS added,
           concat_ws(',', if(o.product_name IS DISTINCT FROM n.product_name, 'product_name', NULL),
                          if(o.category IS DISTINCT FROM n.category, 'category', NULL),
                          if(o.sub_category IS DISTINCT FROM n.sub_category, 'sub_category', NULL),
                          if(o.unit_price IS DISTINCT FROM n.unit_price, 'unit_price', NULL),
                          if(o.cost_price IS DISTINCT FROM n.cost_price, 'cost_price', NULL))
               AS differences,
           o.unit_price AS old_unit_price, n.unit_price AS new_unit_price
    FROM new_state AS n
    LEFT JOIN old_state AS o USING (product_id)
)
SELECT product_id, if(added, 'added', 'changed') AS change_type,
       if(added, NULL, differences) AS changed_columns, old_unit_price, new_unit_price
FROM compared
WHERE added OR differences <> ''
