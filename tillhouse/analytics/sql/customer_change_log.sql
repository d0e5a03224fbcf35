WITH fields AS (
    SELECT customer_id, start_at AS changed_at,
           unnest(['first_name', 'last_name', 'gender', 'birth_date', 'city', 'join_date'])
               AS column_name,
           unnest([first_name, last_name, gender, birth_date::VARCHAR, city, join_date::VARCHAR])
               AS new_value
    FROM {{customers_scd2}}
)
SELECT customer_id, changed_at, column_name, lag(new_value) OVER timeline AS old_value, new_value
FROM fields
WINDOW timeline AS (PARTITION BY customer_id, column_name ORDER BY changed_at)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
