WITH sightings(entity_name, id, ingestion_ts, copies, state) AS (
    SELECT 'customers', customer_id, ingestion_ts, count(*),
           first(record_hash ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 gender DESC NULLS LAST, birth_date DESC NULLS LAST, city DESC NULLS LAST,
                 join_date DESC NULLS LAST)
    FROM {{hash_customers}} GROUP BY ALL
    UNION ALL
    SELECT 'products', product_id, ingestion_ts, count(*),
           first(record_hash ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST,
                 sub_category DESC NULLS LAST, unit_price DESC NULLS LAST,
                 cost_price DESC NULLS LAST)
    FROM {{hash_products}} GROUP BY ALL
    UNION ALL
    SELECT 'stores', store_id, ingestion_ts, count(*),
           first(record_hash ORDER BY store_name DESC NULLS LAST, city DESC NULLS LAST,
                 region DESC NULLS LAST)
    FROM {{hash_stores}} GROUP BY ALL
), compared AS (
    SELECT *, lag(state) OVER (PARTITION BY entity_name, id ORDER BY ingestion_ts) AS earlier
    FROM sightings
)
SELECT entity_name, ingestion_ts, sum(copies)::BIGINT AS row_count,
       sum(if(id IS NULL, copies, 0))::BIGINT AS null_key_rows,
       count(id) FILTER (earlier IS NULL) AS new_keys,
       count(id) FILTER (earlier <> state) AS changed_keys,
       count(id) FILTER (earlier = state) AS unchanged_keys
FROM compared
GROUP BY entity_name, ingestion_ts
