"""Checkpoint intermediate results to limit the cost of executor loss and stale shuffle files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.scratch import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet under `folder` (default: shared scratch space) and read it back.

    Shuffle files are cleaned up immediately. If left to garbage collection, the shuffle files from
    every step would accumulate on executor disks, reaching several times the size of the corpus.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else scratch_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
