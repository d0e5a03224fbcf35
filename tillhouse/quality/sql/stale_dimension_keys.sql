WITH absences AS (
    SELECT entity_name, record_id, max(ingestion_ts) AS last_seen,
           ((max(last_seen) OVER (PARTITION BY entity_name))::DATE - last_seen::DATE)::INT
               AS days_absent
    FROM {{delivered_keys}}
    GROUP BY entity_name, record_id
)
SELECT entity_name, record_id, last_seen, days_absent,
       count(*) FILTER (sale_date > last_seen::DATE) AS sales_since
FROM absences
LEFT JOIN {{key_uses}} USING (entity_name, record_id)
WHERE record_id IS NOT NULL AND days_absent > 35
GROUP BY ALL
