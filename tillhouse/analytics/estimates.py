"""Approximate sales metrics that use sketches to avoid another full shuffle or sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    unix_date,
)

from tillhouse.entities import STORES
from tillhouse.functions.dates import month_start
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.plans.marts import with_region
from tillhouse.plans.views import open_views

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing 28-day distinct customers per region, with about 1% error.

    Daily HyperLogLog sketches are merged over the window, so each sale is processed only once.
    """
    views = open_views(spark, folder)
    transactions = views.transactions("sale_date", "customer_id", "store_id").filter(
        isnotnull("sale_date") & isnotnull("customer_id")
    )
    customer_sketch = distinct_sketch(col("customer_id"))
    daily_sketches = (
        with_region(transactions, views.current(STORES, "region"))
        .groupBy("region", "sale_date")
        .agg(count("*").alias("sale_count"), customer_sketch.alias("sketch"))
    )
    window_28d = (
        Window.partitionBy("region")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(-27, 0)
    )
    return daily_sketches.select(
        "region",
        "sale_date",
        "sale_count",
        hll_sketch_estimate("sketch").alias("day_customers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window_28d)).alias(
            "customers_28d"
        ),
    )


def approx_sale_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of net sale amount per month and region.

    Each estimate is an observed amount with a rank error of at most group size / `accuracy`.
    """
    quantiles = percentile_approx(
        "net_sales_amount", list(_QUANTILES.values()), accuracy
    )
    return (
        open_views(spark, folder)
        .sales()
        .filter(isnotnull("net_sales_amount"))
        .groupBy(month_start("sale_date").alias("sale_month"), "region")
        .agg(
            count("*").alias("sale_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )
