"""Build individual silver and gold tables directly from a bronze folder.

Use these to rebuild or inspect one table without running a whole layer. A function that takes a
`silver` or `gold` folder writes its table there, or to scratch space if none is given, and returns
the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import (
    CUSTOMERS,
    INGESTION_TS,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
    Entity,
)
from tillhouse.operators.conform import RECORD_HASH, with_record_hash
from tillhouse.operators.history import get_current_versions
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans import marts
from tillhouse.plans.gold import describe_gold, refresh_gold
from tillhouse.plans.silver import describe_silver, update_silver
from tillhouse.plans.views import Views
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import store


def silver_refresh(
    spark: SparkSession, bronze: str, silver: str | None = None
) -> DataFrame:
    """Fully refresh all seven silver tables and return their summary statistics."""
    silver = silver or scratch_folder(spark)
    update_silver(spark, bronze, silver, full_refresh=True)
    return describe_silver(spark, silver)


def gold_refresh(
    spark: SparkSession, bronze: str, silver: str | None = None, gold: str | None = None
) -> DataFrame:
    """Update silver, then rebuild and summarize the current dimensions and marts."""
    silver = silver or scratch_folder(spark)
    gold = gold or scratch_folder(spark)
    update_silver(spark, bronze, silver)
    refresh_gold(spark, silver, gold)
    return describe_gold(spark, silver, gold)


def raw_transactions(spark: SparkSession, bronze: str) -> DataFrame:
    """Read the bronze transactions with the merged schema of all ingested files."""
    return Views(spark, bronze).raw(TRANSACTIONS)


def conform_customers(
    spark: SparkSession, bronze: str, silver: str | None = None
) -> DataFrame:
    """Write `customers_source`: all ingested customer rows, with both dates parsed."""
    return store(Views(spark, bronze).typed(CUSTOMERS), silver, "customers_source")


def conform_products(
    spark: SparkSession, bronze: str, silver: str | None = None
) -> DataFrame:
    """Write `products_source`: all ingested product rows, with both prices parsed."""
    return store(Views(spark, bronze).typed(PRODUCTS), silver, "products_source")


def conform_stores(
    spark: SparkSession, bronze: str, silver: str | None = None
) -> DataFrame:
    """Write `stores_source`: all ingested store rows, projected to the silver columns."""
    return store(Views(spark, bronze).typed(STORES), silver, "stores_source")


def conform_transactions(spark: SparkSession, bronze: str) -> DataFrame:
    """Return all ingested transaction rows, with date, quantity and discount parsed."""
    return Views(spark, bronze).typed(TRANSACTIONS)


def hash_customers(spark: SparkSession, bronze: str) -> DataFrame:
    """Return all typed customer rows with a hash of their attributes."""
    return with_record_hash(Views(spark, bronze).typed(CUSTOMERS), CUSTOMERS)


def hash_products(spark: SparkSession, bronze: str) -> DataFrame:
    """Return all typed product rows with a hash of their attributes."""
    return with_record_hash(Views(spark, bronze).typed(PRODUCTS), PRODUCTS)


def hash_stores(spark: SparkSession, bronze: str) -> DataFrame:
    """Return all typed store rows with a hash of their attributes."""
    return with_record_hash(Views(spark, bronze).typed(STORES), STORES)


def dedup_by_key_and_hash(
    spark: SparkSession, bronze: str, dimension: Entity = CUSTOMERS
) -> DataFrame:
    """Deduplicate snapshots, keeping the latest row for each key and record hash.

    The sequence A, B, A reduces to B and the later A, so don't build an SCD2 history from this.
    """
    hashed_df = with_record_hash(Views(spark, bronze).typed(dimension), dimension)
    return latest_per_key(hashed_df, [dimension.key, RECORD_HASH], INGESTION_TS)


def dedup_transactions(
    spark: SparkSession, bronze: str, silver: str | None = None
) -> DataFrame:
    """Write `transactions`: the latest ingested row per id. Null ids are treated as one key."""
    typed_df = Views(spark, bronze).typed(TRANSACTIONS)
    return store(
        latest_per_key(typed_df, [TRANSACTIONS.key], INGESTION_TS),
        silver,
        "transactions",
    )


def customers_scd2(
    spark: SparkSession, bronze: str, silver: str | None = None
) -> DataFrame:
    """Write the SCD2 history of customers."""
    return store(Views(spark, bronze).history(CUSTOMERS), silver, "customers_scd2")


def products_scd2(
    spark: SparkSession, bronze: str, silver: str | None = None
) -> DataFrame:
    """Write the SCD2 history of products."""
    return store(Views(spark, bronze).history(PRODUCTS), silver, "products_scd2")


def stores_scd2(
    spark: SparkSession, bronze: str, silver: str | None = None
) -> DataFrame:
    """Write the SCD2 history of stores."""
    return store(Views(spark, bronze).history(STORES), silver, "stores_scd2")


def customers_current(
    spark: SparkSession, bronze: str, silver: str | None = None
) -> DataFrame:
    """Write the current version of every customer."""
    history = Views(spark, bronze).history(CUSTOMERS)
    return store(get_current_versions(history), silver, "customers_current")


def products_current(
    spark: SparkSession, bronze: str, silver: str | None = None
) -> DataFrame:
    """Write the current version of every product."""
    history = Views(spark, bronze).history(PRODUCTS)
    return store(get_current_versions(history), silver, "products_current")


def stores_current(
    spark: SparkSession, bronze: str, silver: str | None = None
) -> DataFrame:
    """Write the current version of every store."""
    history = Views(spark, bronze).history(STORES)
    return store(get_current_versions(history), silver, "stores_current")


def enrich_with_price(spark: SparkSession, bronze: str) -> DataFrame:
    """Add the product's current price to each transaction, or null if the product is unknown."""
    views = Views(spark, bronze)
    return marts.with_price(views.transactions(), views.current(PRODUCTS, "unit_price"))


def enrich_with_region(spark: SparkSession, bronze: str) -> DataFrame:
    """Add the store's current region to each transaction, or null if the store is unknown."""
    views = Views(spark, bronze)
    return marts.with_region(views.transactions(), views.current(STORES, "region"))


def sales_fact(spark: SparkSession, bronze: str, gold: str | None = None) -> DataFrame:
    """Write `sales`: every transaction with its current price, region, and gross and net amounts."""
    return store(Views(spark, bronze).sales(), gold, "sales")


def daily_region_sales(spark: SparkSession, bronze: str) -> DataFrame:
    """Return net sales by day and region."""
    return marts.region_totals(Views(spark, bronze).sales())


def daily_payment_stats(spark: SparkSession, bronze: str) -> DataFrame:
    """Return the sales count and net sales by day, region and payment method."""
    return marts.payment_totals(Views(spark, bronze).sales())


def region_highest_sales(
    spark: SparkSession, bronze: str, gold: str | None = None
) -> DataFrame:
    """Write the region with the highest net sales for each day."""
    ranking = marts.top_region_per_day(daily_region_sales(spark, bronze))
    return store(ranking, gold, "region_highest_sales")


def payment_preference(
    spark: SparkSession, bronze: str, gold: str | None = None
) -> DataFrame:
    """Write the most used payment method for each day and region."""
    ranking = marts.top_payment_per_region(daily_payment_stats(spark, bronze))
    return store(ranking, gold, "payment_preference")
