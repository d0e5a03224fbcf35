WITH customer_history AS {{customers_scd2}},
     product_history AS {{products_scd2}},
     store_history AS {{stores_scd2}}
SELECT * FROM {{cutover_findings customer}}
UNION ALL SELECT * FROM {{cutover_findings product}}
UNION ALL SELECT * FROM {{cutover_findings store}}
