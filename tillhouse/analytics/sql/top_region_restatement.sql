WITH published AS (
  WITH transactions_raw AS (FROM main.transactions_raw WHERE ingestion_ts < '2026-02-01'),
       products_raw AS (FROM main.products_raw WHERE ingestion_ts < '2026-02-01'),
       stores_raw AS (FROM main.stores_raw WHERE ingestion_ts < '2026-02-01')
  SELECT * FROM {{region_highest_sales}}
)
SELECT o.sale_date, o.region AS old_region, o.total_sales AS old_total,
       n.region AS new_region, n.total_sales AS new_total
FROM published AS o
JOIN {{region_highest_sales}} AS n ON o.sale_date IS NOT DISTINCT FROM n.sale_date
WHERE o.region IS DISTINCT FROM n.region
