"""Shared helpers for streaming from bronze and running queries with the `availableNow` trigger."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.entities import SILVER_LINEAGE, Entity
from tillhouse.lake import CHECKPOINT_DIR, read_bronze, get_bronze_table
from tillhouse.operators.conform import conform
from tillhouse.sources.filesystem import escape_glob

FILES_PER_BATCH = 10_000

# By default a file source ignores files a week older than the newest one that it has seen.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_typed_stream(
    spark: SparkSession,
    bronze: str,
    entity: Entity,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an entity's bronze table as a stream conformed to the silver schema.

    If the entity has not been loaded yet, return an empty batch DataFrame instead.
    """
    return conform(_read_raw_stream(spark, bronze, entity, files_per_batch), entity)


def for_each_typed_batch(
    spark: SparkSession,
    bronze: str,
    entity: Entity,
    files_per_batch: int,
    process_batch: Callable[[DataFrame, int], None],
    base_path: str,
    checkpoint_name: str,
    lineage: Sequence[str] = SILVER_LINEAGE,
) -> StructType:
    """Call `process_batch` on each typed micro-batch from bronze, and return the typed schema.

    Like `for_each_batch` over `read_typed_stream`, but with only the given `lineage` columns.

    Every scan of a micro-batch computes all of the stream's columns, with no column pruning. The
    stream therefore keeps raw strings, and casts are applied inside the batch, where they run only
    in the scans that need them.
    """
    raw_df = _read_raw_stream(spark, bronze, entity, files_per_batch)
    apply_schema = partial(conform, entity=entity, lineage=lineage)
    schema = apply_schema(raw_df).schema
    untyped_df = raw_df.select(schema.names)
    for_each_batch(
        untyped_df,
        lambda df, batch_id: process_batch(apply_schema(df), batch_id),
        base_path,
        checkpoint_name,
    )
    return schema


def _read_raw_stream(
    spark: SparkSession, bronze: str, entity: Entity, files_per_batch: int
) -> DataFrame:
    table = get_bronze_table(spark, bronze, entity.name)
    if not table.exists():
        return read_bronze(spark, bronze, entity)
    reader = spark.readStream.schema(table.read().schema)
    reader = reader.options(**FILE_SOURCE_OPTIONS, maxFilesPerTrigger=files_per_batch)
    return reader.parquet(escape_glob(table.path))


def run_available_now(
    writer: DataStreamWriter, base_path: str, checkpoint_name: str
) -> None:
    """Process all available data and stop, checkpointing alongside the tables in `base_path`."""
    writer = writer.option(
        "checkpointLocation", f"{base_path}/{CHECKPOINT_DIR}/{checkpoint_name}"
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    base_path: str,
    checkpoint_name: str,
) -> None:
    """Pass each new micro-batch to `process_batch`, which must be idempotent to allow replays."""
    if df.isStreaming:
        run_available_now(
            df.writeStream.foreachBatch(process_batch), base_path, checkpoint_name
        )
    else:
        process_batch(df, 0)
