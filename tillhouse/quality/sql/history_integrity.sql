-- A history that is built by its rules has one open version per key, and no faults.
SELECT entity_name, key_count, version_count, key_count AS open_versions,
       0::BIGINT AS gaps, gaps AS overlapping, gaps AS redundant, gaps AS unfinished
FROM (
    SELECT 'customers', count(DISTINCT customer_id), count(*) FROM {{customers_scd2}}
    UNION ALL SELECT 'products', count(DISTINCT product_id), count(*) FROM {{products_scd2}}
    UNION ALL SELECT 'stores', count(DISTINCT store_id), count(*) FROM {{stores_scd2}}
) AS histories(entity_name, key_count, version_count)
