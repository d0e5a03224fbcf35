SELECT *,
       sha256(concat(product_name, '||', category, '||', sub_category,
                     '||', {{double_as_text unit_price}}, '||', {{double_as_text cost_price}}))
           AS record_hash
FROM {{conform_products}}
