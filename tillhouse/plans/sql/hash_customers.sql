SELECT *,
       sha256(concat(first_name, '||', last_name, '||', gender, '||',
                     birth_date, '||', city, '||', join_date)) AS record_hash
FROM {{conform_customers}}
