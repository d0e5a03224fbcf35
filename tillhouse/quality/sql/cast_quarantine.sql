SELECT 'customers' AS entity_name, customer_id AS record_id, column_name, raw_value,
       source_file_path, ingestion_ts
FROM customers_raw UNPIVOT (raw_value FOR column_name IN (birth_date, join_date))
WHERE {{parsed_date raw_value}} IS NULL
UNION ALL
SELECT 'products', product_id, column_name, raw_value, source_file_path, ingestion_ts
FROM products_raw UNPIVOT (raw_value FOR column_name IN (unit_price, cost_price))
WHERE {{parsed_double raw_value}} IS NULL
UNION ALL
SELECT 'transactions', transaction_id, column_name, raw_value, source_file_path, ingestion_ts
FROM transactions_raw UNPIVOT (raw_value FOR column_name IN (sale_date, quantity, discount))
WHERE CASE column_name
          WHEN 'sale_date' THEN {{parsed_date raw_value}} IS NULL
          WHEN 'quantity' THEN {{parsed_int raw_value}} IS NULL
          ELSE {{parsed_double raw_value}} IS NULL
      END
