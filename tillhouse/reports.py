"""Registry of reports, checks and models. Each takes a session and a lake or bronze folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.analytics import customers, estimates, products, sales
from tillhouse.models import (
    baskets,
    forecast,
    identity,
    lapse,
    matching,
    payments,
    recommendations,
    segments,
)
from tillhouse.plans import legacy
from tillhouse.quality import deliveries, keys, lineage, prices, values

REPORTS = {
    report.__name__: report
    for report in (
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
        estimates.approx_distinct_customers,
        estimates.approx_sale_quantiles,
        values.cast_quarantine,
        values.spelling_variants,
        values.approx_hot_keys,
        values.approx_bronze_profile,
        prices.suspect_prices,
        keys.orphan_keys,
        keys.stale_dimension_keys,
        keys.history_integrity,
        keys.legacy_history_integrity,
        legacy.legacy_history_repair,
        legacy.legacy_cutover_check,
        legacy.full_history,
        deliveries.redelivery_audit,
        deliveries.copied_files,
        deliveries.layer_reconciliation,
        deliveries.late_arrival_profile,
        deliveries.hash_change_counts,
        lineage.loaded_files,
        lineage.routing_audit,
        lineage.batch_inventory,
        lineage.feed_volume_check,
        identity.duplicate_customer_groups,
        matching.fuzzy_customer_matching,
        baskets.frequent_product_sets,
        recommendations.product_recommendations,
        segments.customer_segments,
        lapse.customer_lapse_prediction,
        payments.payment_method_prediction,
        forecast.region_sales_forecast,
    )
}

# Parsers for report option strings, keyed by the type of the parameter's default value.
OPTION_PARSERS = {int: int, float: float, date: date.fromisoformat}


def get_report_options(report: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a report's numeric and date parameters with their default values."""
    parameters = inspect.signature(report).parameters.values()
    return {p.name: p.default for p in parameters if type(p.default) in OPTION_PARSERS}
