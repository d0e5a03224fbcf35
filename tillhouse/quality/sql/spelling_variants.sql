WITH spellings AS (
    SELECT column_name, variant, count(*) AS row_count
    FROM (
        SELECT 'payment_method' AS column_name, payment_method AS variant
        FROM {{dedup_transactions}}
        UNION ALL SELECT 'category', category FROM {{products_current}}
        UNION ALL SELECT 'region', region FROM {{stores_current}}
    )
    GROUP BY ALL
)
SELECT *, first_value(variant) OVER (
           PARTITION BY column_name, lower(trim(variant, E' \t\r\n'))
           ORDER BY row_count DESC, variant
       ) AS usual_spelling
FROM spellings
QUALIFY variant <> usual_spelling
