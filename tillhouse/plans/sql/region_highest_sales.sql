SELECT *
FROM {{daily_region_sales}}
QUALIFY row_number() OVER (
    PARTITION BY sale_date ORDER BY round(total_sales, 2) DESC NULLS LAST, region NULLS FIRST
) = 1
