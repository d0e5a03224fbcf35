"""Predict the payment method of a transaction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, grouping_id, isnotnull

from tillhouse.cutoffs import HOLDOUT_START
from tillhouse.entities import WALK_IN_CUSTOMER
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans.views import open_views
from tillhouse.sources.scratch import materialize

# Spark `grouping_id()` values for the customer, store and chain-wide grouping sets.
_CUSTOMER, _STORE, _CHAIN = 1, 2, 3


def payment_method_prediction(
    spark: SparkSession, folder: str, first_day: date = HOLDOUT_START
) -> DataFrame:
    """Return the predicted and actual (if any) payment method of each transaction from `first_day` on.

    Only earlier sales are used for training. Customers tend to reuse a payment method, so the
    prediction is the customer's most frequent one. Anonymous, walk-in and new customers fall back
    to the store's most frequent method, and new stores fall back to the chain's.
    """
    views = open_views(spark, folder)
    transactions = views.reusable(
        views.transactions("sale_date", "customer_id", "store_id", "payment_method")
    )
    method_counts = (
        transactions.filter(
            (col("sale_date") < first_day) & isnotnull("payment_method")
        )
        .groupingSets(
            [
                ["payment_method", "customer_id"],
                ["payment_method", "store_id"],
                ["payment_method"],
            ],
            "payment_method",
            "customer_id",
            "store_id",
        )
        .agg(grouping_id().alias("scope"), count("*").alias("uses"))
    )
    top_methods = materialize(
        latest_per_key(method_counts, ["scope", "customer_id", "store_id"], "uses")
    )
    scope = col("scope")
    method = col("payment_method")
    by_customer = top_methods.filter(
        (scope == _CUSTOMER) & (col("customer_id") != WALK_IN_CUSTOMER)
    )
    by_customer = by_customer.select("customer_id", method.alias("customer_habit"))
    by_store = top_methods.filter(scope == _STORE).select(
        "store_id", method.alias("store_habit")
    )
    chain_method = top_methods.filter(scope == _CHAIN).select(method).scalar()

    holdout = transactions.filter(
        (col("sale_date") >= first_day) & isnotnull("transaction_id")
    )
    holdout = skew_join(holdout, by_customer, ["customer_id"], "left")
    return skew_join(holdout, by_store, ["store_id"], "left").select(
        "transaction_id",
        col("payment_method").alias("actual_method"),
        coalesce("customer_habit", "store_habit", chain_method).alias(
            "predicted_method"
        ),
    )
