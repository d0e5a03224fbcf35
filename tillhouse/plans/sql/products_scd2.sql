WITH sightings AS (
    SELECT *, (product_name, category, sub_category, unit_price, cost_price) AS state
    FROM {{conform_products}}
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, ingestion_ts
        ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST,
                 sub_category DESC NULLS LAST, unit_price DESC NULLS LAST,
                 cost_price DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY ingestion_ts)
)
SELECT product_id, product_name, category, sub_category, unit_price, cost_price,
       ingestion_ts AS start_at,
       lead(ingestion_ts) OVER (PARTITION BY product_id ORDER BY ingestion_ts) AS end_at
FROM changes
