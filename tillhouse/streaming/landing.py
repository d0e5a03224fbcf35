"""Stream files from the landing directory into bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, unix_micros

from tillhouse.entities import RETAIL_RULES, EntityRule
from tillhouse.lake import Lake
from tillhouse.plans.bronze import BronzeLoader, LoadOptions
from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.landing import Landing
from tillhouse.sources.scratch import temporary_folder
from tillhouse.sources.tables import Table
from tillhouse.streaming.runner import FILE_SOURCE_OPTIONS, for_each_batch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_landing(
    spark: SparkSession,
    landing_path: str,
    lake_path: str,
    rules: Sequence[EntityRule] = RETAIL_RULES,
    options: LoadOptions = LoadOptions(),
    sweep: bool = True,
) -> None:
    """Ingest files that arrived since the last trigger, using the same rules as the batch load.

    A CSV stream requires a fixed header, so this streams only file paths and passes each
    micro-batch to the batch loader. The loader skips files already in bronze, which makes replays
    idempotent.

    Spark's file source emits each path only once and ignores names starting with `_` or `.`.
    With `sweep`, a final pass loads those ignored files and any that were empty or unreadable in
    an earlier trigger. It skips files seen in this trigger but lists the directory a second time,
    so a frequently triggered stream may enable it only once a day.
    """
    landing = Landing(spark, landing_path)
    bronze = Lake(lake_path).bronze
    loader = BronzeLoader(landing, bronze, rules, options)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    new_files_df = reader.load(escape_glob(landing.root), **FILE_SOURCE_OPTIONS).select(
        substr("path", lit(len(f"{landing.root}/") + 1)).alias("file_path"),
        col("length").alias("size_bytes"),
        unix_micros("modificationTime").alias("modified_micros"),
    )
    with temporary_folder(spark) as temp_dir:
        seen_table = Table(spark, temp_dir, "offered")

        def load_batch(batch_df: DataFrame, _: int) -> None:
            seen_table.append(loader.load(batch_df, temp_dir).select("file_path"))

        for_each_batch(new_files_df, load_batch, bronze, "landing")
        if sweep:
            files_df = landing.list_files()
            unseen_df = (
                files_df.join(seen_table.read(), "file_path", "anti")
                if seen_table.exists()
                else files_df
            )
            loader.load(unseen_df, temp_dir)
