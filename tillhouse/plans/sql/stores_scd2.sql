WITH sightings AS (
    SELECT *, (store_name, city, region) AS state
    FROM {{conform_stores}}
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, ingestion_ts
        ORDER BY store_name DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY store_id ORDER BY ingestion_ts)
)
SELECT store_id, store_name, city, region,
       ingestion_ts AS start_at,
       lead(ingestion_ts) OVER (PARTITION BY store_id ORDER BY ingestion_ts) AS end_at
FROM changes
