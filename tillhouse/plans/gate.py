"""Data quality gate: publish complete sales and quarantine the rest until a later load fixes them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.entities import TRANSACTIONS
from tillhouse.operators.key_filter import KeyBloomFilter
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table, empty_dataframe

PUBLISHED = "published_sales"
QUARANTINED = "quarantined_sales"

REQUIRED_COLUMNS = ("transaction_id", "sale_date", "region", "quantity", "unit_price")

_STATUS_SCHEMA = f"{TRANSACTIONS.key} string, faults string, net_sales_amount double"


def publish_or_quarantine_sales(
    sales: DataFrame, gold_path: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Write valid `sales` to the published table, and the rest to quarantine with their `faults`.

    `faults` lists the `required` columns that are null. A new price or region can fix or invalidate
    any past sale, so both tables are overwritten, and an interrupted run can safely be rerun.

    Returns the previously or currently quarantined sales with their `first_faults`, `last_faults`,
    amount and `outcome`: released, recalled (previously published), or held.
    """
    spark = sales.sparkSession
    tables = [Table(spark, gold_path, name) for name in (PUBLISHED, QUARANTINED)]
    null_columns = concat_ws(",", *[when(isnull(name), name) for name in required])
    outputs = [
        sales.filter(null_columns == ""),
        sales.withColumn("faults", null_columns).filter(null_columns != ""),
    ]

    before = materialize(
        _read_validation_status(tables)
        .drop("net_sales_amount")
        .toDF("_id", "first_faults", "_known")
    )
    run_concurrently(
        spark, [partial(table.replace, df) for table, df in zip(tables, outputs)]
    )
    after = _read_validation_status(tables)

    was_quarantined = isnotnull("first_faults")
    is_quarantined = isnotnull("faults")
    outcome = (
        when(col("is_stored") & ~is_quarantined, "released")
        .when(col("_known") & ~was_quarantined, "recalled")
        .otherwise("held")
    )
    quarantined_ids = (
        before.filter(was_quarantined)
        .select("_id")
        .union(after.filter(is_quarantined).select(TRANSACTIONS.key))
    )
    bloom_filter = KeyBloomFilter.of(quarantined_ids, "_id")
    before = bloom_filter.passing(before, "_id")
    after = bloom_filter.passing(after, TRANSACTIONS.key)
    joined = before.join(after, equal_null("_id", TRANSACTIONS.key), "full")
    return joined.filter(was_quarantined | is_quarantined).select(
        coalesce(TRANSACTIONS.key, "_id").alias(TRANSACTIONS.key),
        "first_faults",
        col("faults").alias("last_faults"),
        outcome.alias("outcome"),
        "net_sales_amount",
    )


def _read_validation_status(tables: Sequence[Table]) -> DataFrame:
    """Read every stored sale with its `faults`, which is null for published sales."""
    df = empty_dataframe(tables[0].spark, _STATUS_SCHEMA)
    for table in tables:
        if table.exists() and not table.is_damaged():
            df = df.union(table.read(schema=_STATUS_SCHEMA))
    return df.withColumn("is_stored", lit(True))
