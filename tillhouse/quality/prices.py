"""Quality checks for the current prices that the gold layer applies to all historical sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, isnotnull, log, struct, when

from tillhouse.entities import PRODUCTS
from tillhouse.operators.joins import skew_join
from tillhouse.plans.marts import with_amounts
from tillhouse.plans.views import open_views
from tillhouse.sources.scratch import materialize


def suspect_prices(
    spark: SparkSession, folder: str, factor: float = 100.0
) -> DataFrame:
    """Find products with an implausible current price and summarize the affected sales.

    One placeholder price restates every sale of its product and can change a day's top region.
    The verdict is the first that applies: `missing`; `invalid`, not a finite number above 0;
    `outlier`, over `factor` times above or below the `typical_price`, which is the geometric mean
    of the category's valid prices; or `below_cost`.
    """
    views = open_views(spark, folder)
    products = views.current(PRODUCTS, "category", "unit_price", "cost_price")
    flagged = materialize(
        _classify_prices(products, factor).filter(isnotnull("verdict"))
    )

    transactions = views.transactions("product_id", "quantity", "discount")
    prices = flagged.select("product_id", "unit_price")
    affected_sales = (
        with_amounts(skew_join(transactions, prices, ["product_id"], "inner"))
        .groupBy("product_id")
        .agg(
            count("*").alias("sale_count"), F.sum("net_sales_amount").alias("net_sales")
        )
    )
    return flagged.join(affected_sales, "product_id", "left").fillna(0, "sale_count")


def _classify_prices(products: DataFrame, factor: float) -> DataFrame:
    price = col("unit_price")
    typical_price = col("typical_price")
    is_valid = (price > 0) & (price < float("inf"))
    # Wrap the category in a struct to make the join key null-safe.
    keyed_products = products.withColumn("_group", struct("category"))
    geometric_mean = exp(avg(log(price))).alias("typical_price")
    category_prices = (
        keyed_products.filter(is_valid).groupBy("_group").agg(geometric_mean)
    )
    verdict = (
        when(price.isNull(), "missing")
        .when(~is_valid, "invalid")
        .when(
            (price > typical_price * factor) | (price * factor < typical_price),
            "outlier",
        )
        .when(price < col("cost_price"), "below_cost")
    )
    joined = skew_join(keyed_products, category_prices, ["_group"], "left")
    return joined.select(*products.columns, typical_price, verdict.alias("verdict"))
