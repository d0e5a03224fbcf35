SELECT * FROM {{products_scd2}} WHERE end_at IS NULL
