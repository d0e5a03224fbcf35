SELECT *, sha256(concat(store_name, '||', city, '||', region)) AS record_hash
FROM {{conform_stores}}
