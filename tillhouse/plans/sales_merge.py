"""Incrementally merge changes into the sales table, as an alternative to a full rebuild.

The merged table has two more columns than the rebuilt one: `ingestion_ts`, which distinguishes a
correction from a stale record, and `changed_run`, the last run that inserted or updated the row.
Consumers can use the latter to read changes incrementally.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tillhouse.entities import INGESTION_TS, PRODUCTS, STORES, TRANSACTIONS
from tillhouse.functions.columns import is_distinct_from
from tillhouse.functions.dates import timestamp_ntz_literal, year_month
from tillhouse.lake import SilverDimension, get_latest_transactions_table
from tillhouse.operators.joins import broadcast_if_small, skew_join
from tillhouse.operators.ranking import resolve_duplicate_keys
from tillhouse.operators.upsert import BEFORE
from tillhouse.plans.marts import price_sales
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import temporary_folder
from tillhouse.sources.tables import PARTITION_COLUMN, Table

CHANGED_RUN = "changed_run"

# The amounts are derived from these columns, so comparing these is enough to detect a change.
_COMPARED_COLUMNS = (*TRANSACTIONS.attributes, "unit_price", "region")

# Marker indicating that the dimension snapshots match the prices and regions of all stored sales.
_PRICING_IN_SYNC = "priced_in_step"


def merge_sales(
    transactions: DataFrame, products: DataFrame, stores: DataFrame, gold: str, run: int
) -> None:
    """Upsert typed `transactions`, and restate sales whose price or region is stale.

    `products` and `stores` hold the current row for each key. A snapshot of their prices and
    regions is saved with the table so the next run can detect changes. Only changed rows are
    written. After an interrupted run the snapshots aren't trusted, and every sale is checked.
    """
    spark = transactions.sparkSession
    sales = get_latest_transactions_table(spark, gold, "sales")
    incoming_df = transactions.select(*TRANSACTIONS.columns, INGESTION_TS)
    snapshot_table = partial(Table, spark, f"{sales.table.path}/_priced_with")
    dimensions = {
        snapshot_table(PRODUCTS.name): products.select(PRODUCTS.key, "unit_price"),
        snapshot_table(STORES.name): stores.select(STORES.key, "region"),
    }
    if sales.table.is_mergeable():
        existing_df = sales.table.read_with_part()
        if sales.table.read_note(_PRICING_IN_SYNC):
            existing_df = sales.rivals(existing_df, incoming_df).union(
                _find_stale_sales(existing_df, dimensions)
            )
        sales.table.write_note(_PRICING_IN_SYNC, "")
        old_values = struct(*[f"{BEFORE}.{name}" for name in _COMPARED_COLUMNS])
        is_changed = isnull(BEFORE) | is_distinct_from(
            old_values, struct(*_COMPARED_COLUMNS)
        )
        changed_run = when(is_changed, run).otherwise(col(f"{BEFORE}.{CHANGED_RUN}"))
        with temporary_folder(spark) as scratch:
            candidates_df, inserts_df = sales.contest(
                existing_df, incoming_df, incoming_df, scratch
            )
            latest_df = sales.latest(candidates_df, **{BEFORE: F.max(BEFORE)})
            priced_df = price_sales(latest_df, products, stores, INGESTION_TS, BEFORE)
            inserts_df = price_sales(inserts_df, products, stores, INGESTION_TS)
            sales.store_changes(
                priced_df.withColumn(CHANGED_RUN, changed_run),
                inserts_df.withColumn(CHANGED_RUN, lit(run)),
            )
    else:
        initial_df = sales.filed(
            resolve_duplicate_keys(incoming_df, sales.key, sales.latest)
        )
        sales.table.create(
            _price_initial_sales(initial_df, products, stores, run), sales.key
        )
    run_concurrently(
        spark, [partial(table.replace, df) for table, df in dimensions.items()]
    )
    sales.table.write_note(_PRICING_IN_SYNC, f"after run {run}")


def update_sales(spark: SparkSession, silver: str, gold: str, run: int) -> None:
    """Merge the silver changes made since the last merge into the sales table.

    Ingestion timestamps increase monotonically, so the latest one in sales is the high-water mark.
    The table is recreated if it is missing, corrupt or was last written by a full rebuild.
    """
    sales = get_latest_transactions_table(spark, gold, "sales").table
    transactions = get_latest_transactions_table(spark, silver).table.read_with_part()
    products = SilverDimension(spark, silver, PRODUCTS).history.current()
    stores = SilverDimension(spark, silver, STORES).history.current()
    if not sales.is_mergeable():
        sales.replace(
            _price_initial_sales(transactions, products, stores, run), TRANSACTIONS.key
        )
        return
    if watermark := sales.read().select(F.max(INGESTION_TS)).first()[0]:
        partition_filter = col(PARTITION_COLUMN) >= year_month(
            timestamp_ntz_literal(watermark)
        )
        transactions = transactions.filter(
            partition_filter & (col(INGESTION_TS) > timestamp_ntz_literal(watermark))
        )
    merge_sales(transactions, products, stores, gold, run)


def _price_initial_sales(
    latest_df: DataFrame, products: DataFrame, stores: DataFrame, run: int
) -> DataFrame:
    sales = price_sales(latest_df, products, stores, INGESTION_TS, PARTITION_COLUMN)
    return sales.withColumn(CHANGED_RUN, lit(run))


def _find_stale_sales(
    existing_df: DataFrame, dimensions: dict[Table, DataFrame]
) -> DataFrame:
    """Return the sales whose row in any (key, value) dimension has changed since its snapshot."""
    flagged_df, flag_columns = existing_df, []
    for snapshot, current_df in dimensions.items():
        key, value = current_df.columns
        joined_df = current_df.join(
            snapshot.read(schema=current_df.schema).toDF(key, "_former"), key, "full"
        )
        flag_columns.append(f"_new_{value}")
        changed_keys = joined_df.filter(is_distinct_from(value, "_former")).select(
            key, lit(True).alias(flag_columns[-1])
        )
        flagged_df = skew_join(
            flagged_df, broadcast_if_small(changed_keys), [key], "left"
        )
    return flagged_df.filter(coalesce(*flag_columns)).drop(*flag_columns)
