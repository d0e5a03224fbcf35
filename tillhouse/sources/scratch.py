"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import AbstractContextManager
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.sources.filesystem import FileSystem, escape_glob

# A row group is read by a single task. Parquet's default of 128 MB holds ten million transactions.
ROW_GROUP_BYTES = 16 * 2**20

# Tables consist mostly of IDs, which Zstandard's fastest level compresses better than Snappy.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def splittable_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for compressed Parquet files with small row groups for parallel reads."""
    return rows.write.options(**_COMPRESSION).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{_local_temp_folder().name}"


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path for results that must stay readable after a job returns."""
    return f"{scratch_root(spark)}/tillhouse-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a scratch folder that is deleted when the `with` block exits."""
    root = scratch_root(spark)
    return FileSystem(spark, root).temporary_folder(root)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to Parquet under `folder` (scratch storage by default) and read them back.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual size
    of the result when it chooses between a broadcast and a shuffle join.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else scratch_folder(spark)
    splittable_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
