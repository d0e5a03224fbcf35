"""Reports on source files, batches and feeds, based on the bronze lineage columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    median,
    sequence,
    when,
)

from tillhouse.entities import ENTITIES, INGESTION_TS, RETAIL_RULES, EntityRule
from tillhouse.functions.columns import is_distinct_from
from tillhouse.functions.paths import extract_batch_label, file_name, resolve_entity
from tillhouse.plans.views import open_views

_WEEKS_COMPARED = 4


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored rows and load timestamps per file. Multiple timestamps mean a duplicate load."""
    return (
        _count_rows_per_file_load(spark, folder)
        .groupBy("entity_name", "source_file_path")
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("load_times"))
    )


def routing_audit(
    spark: SparkSession, folder: str, rules: Sequence[EntityRule] = RETAIL_RULES
) -> DataFrame:
    """Report the entity that `rules` would route files to, per table and file name.

    Run this before changing the rules: a file flagged `would_move` has no record in its new table,
    so it is ingested again if it is still in the landing folder.
    """
    name = col("file_name")
    return (
        _count_rows_per_file_load(spark, folder)
        .groupBy("entity_name", file_name(col("source_file_path")).alias("file_name"))
        .agg(
            count_distinct("source_file_path").alias("file_count"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumn("routed_to", resolve_entity(name, rules))
        .withColumn("would_move", is_distinct_from("entity_name", "routed_to"))
    )


def batch_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize file counts, row counts and load times per batch folder and entity.

    This shows what withdrawing the batch would remove. A large gap between the first and last load
    indicates late-arriving files.
    """
    return (
        _count_rows_per_file_load(spark, folder)
        .groupBy(
            extract_batch_label(col("source_file_path")).alias("snapshot_batch"),
            "entity_name",
        )
        .agg(
            count_distinct("source_file_path").alias("file_count"),
            F.sum("row_count").alias("row_count"),
            F.min(INGESTION_TS).alias("first_loaded"),
            F.max(INGESTION_TS).alias("last_loaded"),
        )
    )


def feed_volume_check(
    spark: SparkSession, folder: str, tolerance: float = 2.0
) -> DataFrame:
    """Flag days when a regular feed was `missing`, or `low` or `high` by over `tolerance` times.

    Ingestion accepts any volume, so a stopped or truncated feed silently lowers the totals. A feed
    is identified by file name, and is regular if it arrived on the same weekday in at least three
    of the previous four weeks. `usual_rows` is the median row count of those deliveries. Days after
    the last load are excluded.
    """
    daily_counts = (
        _count_rows_per_file_load(spark, folder)
        .groupBy(
            "entity_name",
            file_name(col("source_file_path")).alias("file_name"),
            col(INGESTION_TS).cast("date").alias("load_day"),
        )
        .agg(F.sum("row_count").alias("rows"))
    )
    # Explode each day into the next four weeks, so that days without a delivery also get a row.
    weeks_later = col("weeks_later")
    rows = col("rows")
    with_baseline = (
        daily_counts.withColumn(
            "weeks_later", explode(sequence(lit(0), lit(_WEEKS_COMPARED)))
        )
        .withColumn("load_day", date_add("load_day", weeks_later * 7))
        .filter(col("load_day") <= daily_counts.select(F.max("load_day")).scalar())
        .groupBy("entity_name", "file_name", "load_day")
        .agg(
            F.sum(when(weeks_later == 0, rows).otherwise(0)).alias("row_count"),
            median(when(weeks_later > 0, rows)).alias("usual_rows"),
            count_if(weeks_later > 0).alias("earlier_deliveries"),
        )
    )
    actual = col("row_count")
    baseline = col("usual_rows")
    verdict = (
        when(actual == 0, "missing")
        .when(actual * tolerance < baseline, "low")
        .when(actual > baseline * tolerance, "high")
    )
    return (
        with_baseline.withColumn("verdict", verdict)
        .filter(
            (col("earlier_deliveries") >= _WEEKS_COMPARED - 1) & isnotnull("verdict")
        )
        .drop("earlier_deliveries")
    )


def _count_rows_per_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per table, source path and load time, reading the bronze tables directly."""
    views = open_views(spark, folder)
    lineage = [
        views.raw(entity).select(lit(entity.name), "source_file_path", INGESTION_TS)
        for entity in ENTITIES
    ]
    df = reduce(DataFrame.union, lineage).toDF(
        "entity_name", "source_file_path", INGESTION_TS
    )
    return df.groupBy(*df.columns).agg(count("*").alias("row_count"))
