SELECT *
FROM {{daily_payment_stats}}
QUALIFY row_number() OVER (
    PARTITION BY sale_date, region
    ORDER BY payment_count DESC, round(total_sales, 2) DESC NULLS LAST, payment_method NULLS FIRST
) = 1
