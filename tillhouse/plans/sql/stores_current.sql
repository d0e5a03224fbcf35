SELECT * FROM {{stores_scd2}} WHERE end_at IS NULL
