"""Reports on product history: catalogue changes and the effect of price on demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
    when,
)

from tillhouse.analytics.sales import join_as_of_sale_date
from tillhouse.cutoffs import NEW_CATALOGUE_DATE, OLD_CATALOGUE_DATE
from tillhouse.entities import PRODUCTS
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.history import START
from tillhouse.operators.temporal import diff_snapshots, with_previous
from tillhouse.plans.views import open_views


def product_snapshot_diff(
    spark: SparkSession,
    folder: str,
    old_moment: date = OLD_CATALOGUE_DATE,
    new_moment: date = NEW_CATALOGUE_DATE,
) -> DataFrame:
    """Return products added to the catalogue or changed between two dates or datetimes."""
    history = open_views(spark, folder).history(PRODUCTS)
    return diff_snapshots(
        history,
        [PRODUCTS.key],
        timestamp_ntz_literal(old_moment),
        timestamp_ntz_literal(new_moment),
    ).select(
        PRODUCTS.key,
        "change_type",
        "changed_columns",
        col("old.unit_price").alias("old_unit_price"),
        col("new.unit_price").alias("new_unit_price"),
    )


def price_change_effect(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Compute units sold in the `days` days before and after each price change.

    The change date counts as after. Each change is exploded by date and joined to daily totals,
    which avoids a many-to-many join between a best seller's sales and its price changes.
    """
    views = open_views(spark, folder)
    changes = (
        with_previous(views.history(PRODUCTS), [PRODUCTS.key])
        .select(
            "product_id",
            col(START).alias("changed_at"),
            col("previous.unit_price").alias("old_price"),
            col("unit_price").alias("new_price"),
        )
        .filter("old_price <> new_price")
    )
    daily_units = (
        views.transactions("sale_date", "product_id", "quantity")
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").alias("units"))
    )
    offset = col("offset")
    units = coalesce("units", lit(0))
    return (
        changes.withColumn("offset", explode(sequence(lit(-days), lit(days - 1))))
        .withColumn("sale_date", date_add(col("changed_at").cast("date"), offset))
        .join(daily_units, ["product_id", "sale_date"], "left")
        .groupBy(*changes.columns)
        .agg(
            F.sum(when(offset < 0, units).otherwise(0)).alias("units_before"),
            F.sum(when(offset >= 0, units).otherwise(0)).alias("units_after"),
        )
    )


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the percent change in quantity per 1% change in price, for each category.

    This is the least-squares slope of log quantity on log price, using the price as of the sale
    date. Both are centred per product, so only within-product price variation contributes, not
    price differences between products. Returns and products sold at a single price are excluded.
    """
    views = open_views(spark, folder)
    purchases = views.transactions("sale_date", "product_id", "quantity").filter(
        "quantity > 0"
    )
    price = col("unit_price")
    log_price = log(price)
    log_quantity = log("quantity")
    product_stats = (
        join_as_of_sale_date(purchases, views, PRODUCTS, "unit_price")
        .filter((price > 0) & (price < float("inf")))
        .groupBy("product_id")
        .agg(
            count("*").alias("sales"),
            regr_sxx(log_quantity, log_price).alias("price_spread"),
            regr_sxy(log_quantity, log_price).alias("joint_spread"),
            (F.min(price) < F.max(price)).alias("was_repriced"),
        )
        .filter("was_repriced")
    )
    return (
        product_stats.join(views.current(PRODUCTS, "category"), "product_id")
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            F.sum("sales").alias("sale_count"),
            try_divide(F.sum("joint_spread"), F.sum("price_spread")).alias(
                "elasticity"
            ),
        )
    )
