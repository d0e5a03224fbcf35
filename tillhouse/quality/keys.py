"""Integrity checks for transaction foreign keys and SCD2 dimension histories."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lit,
)

from tillhouse.entities import DIMENSIONS, INGESTION_TS, Entity
from tillhouse.operators.history import END, START
from tillhouse.operators.joins import skew_join
from tillhouse.operators.summaries import IS_ROW, union_and_group_by_name
from tillhouse.operators.temporal import flag_timeline_violations
from tillhouse.plans.legacy import read_legacy_versions
from tillhouse.plans.views import Views, open_views

_KEY = ["entity_name", "record_id"]


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find transaction foreign keys, including null, that have no match in their dimension.

    These sales stay in gold without a price or region. Each row gives their count and date range.
    """
    views = open_views(spark, folder)
    dimension_keys = [
        views.raw(d).select(lit(d.name), d.key).toDF(*_KEY) for d in DIMENSIONS
    ]
    foreign_keys = (
        _unpivot_foreign_keys(views)
        .groupBy(*_KEY)
        .agg(
            count("*").alias("transaction_count"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )
    orphans = foreign_keys.join(
        reduce(DataFrame.union, dimension_keys).distinct(), _KEY, "anti"
    )
    return orphans.withColumnRenamed("record_id", "orphan_id")


def stale_dimension_keys(
    spark: SparkSession, folder: str, grace_days: int = 35
) -> DataFrame:
    """Find keys last delivered more than `grace_days` before their dimension's latest load.

    History tables never expire absent keys, so these are still current. `sales_since` counts the
    transactions that reference the key after the day it was last delivered.
    """
    views = open_views(spark, folder)
    absences = reduce(
        DataFrame.union, [_find_absent_keys(views.raw(d), d) for d in DIMENSIONS]
    )
    stale = absences.filter(col("days_absent") > grace_days)
    after_last_seen = col("sale_date") > col("last_seen").cast("date")
    sale_counts = (
        skew_join(_unpivot_foreign_keys(views), stale, _KEY, "semi", after_last_seen)
        .groupBy(*_KEY)
        .count()
    )
    return stale.join(sale_counts, _KEY, "left").select(
        *stale.columns, coalesce("count", lit(0)).alias("sales_since")
    )


def history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the keys, versions and timeline violations in each SCD2 history table.

    The sales join relies on one open version per key: a second would double-count its sales. Run
    this after manually editing or restoring a history table; the last four counts must be 0.
    """
    return _count_violations(open_views(spark, folder).history)


def legacy_history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Run the `history_integrity` checks on the `<dimension>_legacy` tables from another system.

    Run this before relying on those tables. Versions with a null key or start can't be placed on a
    timeline and are excluded.
    """

    def read_valid_versions(dimension: Entity) -> DataFrame:
        return read_legacy_versions(spark, folder, dimension).dropna(
            subset=[dimension.key, START]
        )

    return _count_violations(read_valid_versions)


def _count_violations(read_history: Callable[[Entity], DataFrame]) -> DataFrame:
    flagged = {
        d.name: flag_timeline_violations(read_history(d), [d.key]).select(
            col(d.key).alias("key"), END, "gap", "overlap", "redundant", "unfinished"
        )
        for d in DIMENSIONS
    }
    return union_and_group_by_name(flagged, "entity_name").agg(
        count_distinct("key").alias("key_count"),
        count(IS_ROW).alias("version_count"),
        (count(IS_ROW) - count(END)).alias("open_versions"),
        count_if("gap").alias("gaps"),
        count_if("overlap").alias("overlapping"),
        count_if("redundant").alias("redundant"),
        count_if("unfinished").alias("unfinished"),
    )


def _find_absent_keys(raw: DataFrame, dimension: Entity) -> DataFrame:
    latest_load_date = raw.select(F.max(INGESTION_TS).cast("date")).scalar()
    return (
        raw.filter(isnotnull(dimension.key))
        .groupBy(col(dimension.key).alias("record_id"))
        .agg(F.max(INGESTION_TS).alias("last_seen"))
        .select(
            lit(dimension.name).alias("entity_name"),
            "record_id",
            "last_seen",
            datediff(latest_load_date, col("last_seen").cast("date")).alias(
                "days_absent"
            ),
        )
    )


def _unpivot_foreign_keys(views: Views) -> DataFrame:
    """Unpivot each transaction into three rows, each with the sale date and one foreign key."""
    transactions = views.transactions("sale_date", *[d.key for d in DIMENSIONS])
    foreign_keys = [
        col(dimension.key).alias(dimension.name) for dimension in DIMENSIONS
    ]
    return transactions.unpivot("sale_date", foreign_keys, *_KEY)
