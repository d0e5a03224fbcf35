SELECT * FROM {{customers_scd2}} WHERE end_at IS NULL
