"""Market basket analysis: find products that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnotnull, size

from tillhouse.entities import WALK_IN_CUSTOMER
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.plans.views import Views, open_views


def get_purchases(views: Views) -> DataFrame:
    """Return sales with a date, product and customer, excluding returns and the shared walk-in account."""
    transactions = views.transactions(
        "sale_date", "customer_id", "product_id", "store_id", "quantity"
    )
    is_purchase = (col("quantity") > 0) & (col("customer_id") != WALK_IN_CUSTOMER)
    return transactions.filter(is_purchase).dropna(subset=["sale_date", "product_id"])


def frequent_product_sets(
    spark: SparkSession, folder: str, min_baskets: int = 5
) -> DataFrame:
    """Return all itemsets of two or more products that appear in at least `min_baskets` baskets.

    A basket is one customer's purchases in one store on one day. `support` is the fraction of all
    baskets that contain the itemset.
    """
    purchases = get_purchases(open_views(spark, folder)).filter(isnotnull("store_id"))
    itemsets = find_frequent_itemsets(
        purchases, ["customer_id", "store_id", "sale_date"], "product_id", min_baskets
    )
    return itemsets.select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        "basket_count",
        "support",
    )
