WITH sightings AS (
    SELECT *, (first_name, last_name, gender, birth_date, city, join_date) AS state
    FROM {{conform_customers}}
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ingestion_ts
        ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST,
                 birth_date DESC NULLS LAST, city DESC NULLS LAST, join_date DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY ingestion_ts)
)
SELECT customer_id, first_name, last_name, gender, birth_date, city, join_date,
       ingestion_ts AS start_at,
       lead(ingestion_ts) OVER (PARTITION BY customer_id ORDER BY ingestion_ts) AS end_at
FROM changes
