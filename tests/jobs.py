"""Jobs that take a SparkSession and a bronze directory and have an exact SQL equivalent."""

from tillhouse.analytics import customers, products, sales
from tillhouse.models import baskets, identity
from tillhouse.plans import queries
from tillhouse.quality import deliveries, keys, lineage, prices, values

EXACT_JOBS = [
    queries.raw_transactions,
    queries.conform_customers,
    queries.conform_products,
    queries.conform_stores,
    queries.conform_transactions,
    queries.hash_customers,
    queries.hash_products,
    queries.hash_stores,
    queries.dedup_by_key_and_hash,
    queries.dedup_transactions,
    queries.customers_scd2,
    queries.products_scd2,
    queries.stores_scd2,
    queries.customers_current,
    queries.products_current,
    queries.stores_current,
    queries.enrich_with_price,
    queries.enrich_with_region,
    queries.sales_fact,
    queries.daily_region_sales,
    queries.daily_payment_stats,
    queries.region_highest_sales,
    queries.payment_preference,
    queries.silver_refresh,
    queries.gold_refresh,
    values.cast_quarantine,
    values.spelling_variants,
    prices.suspect_prices,
    keys.orphan_keys,
    keys.stale_dimension_keys,
    keys.history_integrity,
    lineage.loaded_files,
    lineage.routing_audit,
    lineage.batch_inventory,
    lineage.feed_volume_check,
    deliveries.redelivery_audit,
    deliveries.copied_files,
    deliveries.layer_reconciliation,
    deliveries.late_arrival_profile,
    deliveries.hash_change_counts,
    sales.sales_point_in_time,
    sales.sales_restatement,
    sales.top_region_restatement,
    sales.category_margin,
    sales.top_products_by_region,
    sales.sales_rollup,
    sales.store_rolling_sales,
    products.product_snapshot_diff,
    products.price_change_effect,
    products.price_elasticity,
    customers.customer_change_log,
    customers.customer_value,
    customers.cohort_retention,
    identity.duplicate_customer_groups,
    baskets.frequent_product_sets,
]
