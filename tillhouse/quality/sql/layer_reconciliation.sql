WITH delivered AS (
    SELECT snapshot_batch, count(DISTINCT source_file_path) AS file_count, count(*) AS bronze_rows
    FROM transactions_raw
    GROUP BY snapshot_batch
), survivors AS (
    SELECT snapshot_batch, true AS survived, region, net_sales_amount
    FROM {{dedup_transactions}} AS silver
    JOIN {{sales_fact}} AS gold ON silver.transaction_id IS NOT DISTINCT FROM gold.transaction_id
)
SELECT snapshot_batch, file_count, bronze_rows,
       count(survived) AS silver_rows,
       bronze_rows - count(survived) AS dropped_rows,
       count(survived) - count(net_sales_amount) AS unpriced_rows,
       count(survived) - count(region) AS no_region_rows,
       sum(net_sales_amount) AS total_sales
FROM delivered
LEFT JOIN survivors USING (snapshot_batch)
GROUP BY snapshot_batch, file_count, bronze_rows
