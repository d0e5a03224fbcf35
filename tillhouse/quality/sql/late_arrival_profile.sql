WITH arrivals AS (
    SELECT transaction_id, min(ingestion_ts)::DATE AS arrival_day
    FROM transactions_raw
    GROUP BY transaction_id
)
SELECT sale_date, count(*) AS transaction_count,
       count(*) FILTER (arrival_day - sale_date > [1, 1, 1, 1, 3, 2, 1][isodow(sale_date)])
           AS late_count,
       max(arrival_day - sale_date)::INT AS max_delay_days,
       avg(arrival_day - sale_date) AS mean_delay_days
FROM {{dedup_transactions}}
JOIN arrivals USING (transaction_id)
WHERE sale_date IS NOT NULL
GROUP BY sale_date
