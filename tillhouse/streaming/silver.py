"""Incrementally update silver tables from a stream of bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import TRANSACTIONS, Entity
from tillhouse.lake import SilverDimension, SilverTransactions
from tillhouse.plans.views import Views
from tillhouse.streaming.runner import FILES_PER_BATCH, for_each_typed_batch


def stream_transactions(
    spark: SparkSession,
    bronze: str,
    silver: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each new micro-batch into the silver transactions table, and return that table.

    The most recently ingested record is kept regardless of which batch contains it, so batch
    order and replays don't affect the result.
    """
    target = SilverTransactions(spark, silver)
    if target.latest.table.is_damaged():
        target.rebuild(Views(spark, bronze).typed(TRANSACTIONS))
    schema = for_each_typed_batch(
        spark,
        bronze,
        TRANSACTIONS,
        files_per_batch,
        target.merge,
        silver,
        TRANSACTIONS.name,
    )
    return target.latest.table.read(schema=schema)


def stream_history(
    spark: SparkSession,
    bronze: str,
    silver: str,
    dimension: Entity,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge each new micro-batch into a dimension's source and history tables; return the history.

    Versions are ordered by ingestion time, not by the order in which the stream reads them. The
    batch ID identifies the batch's partition in the source table, so a replay adds no duplicates.
    """
    target = SilverDimension(spark, silver, dimension)
    for_each_typed_batch(
        spark, bronze, dimension, files_per_batch, target.merge, silver, dimension.name
    )
    return target.history.table.read()
