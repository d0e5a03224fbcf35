WITH deliveries AS (
    SELECT *,
           (sale_date, customer_id, product_id, store_id, quantity, discount, payment_method)
               AS state
    FROM {{conform_transactions}}
    WHERE transaction_id IS NOT NULL
), conflicts AS (
    SELECT transaction_id FROM deliveries
    GROUP BY transaction_id, ingestion_ts
    HAVING count(DISTINCT state) > 1
)
SELECT transaction_id, count(*) AS row_count, count(DISTINCT source_file_path) AS file_count,
       count(DISTINCT state) AS state_count,
       min(ingestion_ts) AS first_loaded, max(ingestion_ts) AS last_loaded,
       CASE WHEN transaction_id IN (FROM conflicts) THEN 'conflict'
            WHEN count(DISTINCT state) > 1 THEN 'corrected'
            ELSE 'repeated' END AS verdict
FROM deliveries
GROUP BY transaction_id
HAVING count(*) > 1
