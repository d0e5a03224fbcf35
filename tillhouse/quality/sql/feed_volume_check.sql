WITH days AS (
    SELECT entity_name, file_name, ingestion_ts::DATE AS day, sum(row_count)::BIGINT AS delivered
    FROM {{file_loads}}
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS load_day FROM days
), regular AS (
    SELECT entity_name, file_name, load_day, median(delivered)::DOUBLE AS usual_rows
    FROM calendar JOIN days ON load_day - day IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT entity_name, file_name, load_day, coalesce(delivered, 0) AS row_count, usual_rows,
       CASE WHEN delivered IS NULL THEN 'missing'
            WHEN delivered * 2 < usual_rows THEN 'low'
            WHEN delivered > usual_rows * 2 THEN 'high' END AS verdict
FROM regular
LEFT JOIN (SELECT *, day AS load_day FROM days) USING (entity_name, file_name, load_day)
WHERE verdict IS NOT NULL
