"""Bootstrap a lake from externally built bronze tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, when

from tillhouse.entities import ENTITIES, INGESTION_TS
from tillhouse.functions.dates import to_utc_ntz
from tillhouse.lake import Lake, get_bronze_table
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import column_names
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.landing import Landing
from tillhouse.sources.tables import PARTITION_COLUMN, Table


def import_bronze(
    spark: SparkSession,
    source: str,
    lake: str,
    renames: Mapping[str, str] | None = None,
    former_landing: str | None = None,
) -> None:
    """Copy the tables `<entity>_raw.parquet` in the folder `source` into the lake's bronze layer.

    The rows keep their lineage, so their files are not loaded again and the histories can be
    rebuilt in full. Columns are named as a load would name them, by the same `renames`. If the
    export recorded absolute paths, `former_landing` is the folder that they were loaded from.

    Where the rows need no change, executors copy the files instead of decoding and encoding them.

    Tables that the lake already has are left alone, which makes it safe to repeat an import.
    """

    def import_table(entity_name: str) -> None:
        source_table = get_bronze_table(spark, source, entity_name)
        target_table = get_bronze_table(spark, Lake(lake).bronze, entity_name)
        if source_table.exists() and not target_table.exists():
            source_df = source_table.read_with_part()
            normalized_df = _normalize_exported_rows(
                source_df.drop(PARTITION_COLUMN), renames or {}, former_landing
            )
            is_unchanged = (
                not former_landing and normalized_df.schema == source_df.schema
            )
            if not (
                is_unchanged and _copy_files(source_table, source_df, target_table)
            ):
                target_table.append(normalized_df)

    if not FileSystem(spark, source).exists(source):
        raise FileNotFoundError(f"there is no export at {source}")
    run_concurrently(spark, [partial(import_table, entity.name) for entity in ENTITIES])


def _copy_files(source_table: Table, source_df: DataFrame, target_table: Table) -> bool:
    """Copy the input files of `source_df` as the target's first load, returning True on success.

    The copy is only committed if its schema and row count match `source_df`. Files in subfolders
    are not copied, because the folder names may encode partition columns.
    """
    spark = source_table.spark
    is_single_file = FileSystem(spark, source_table.folder).is_file(source_table.path)
    source = Landing(
        spark, source_table.folder if is_single_file else source_table.path
    )
    source_fs = FileSystem(spark, source.root)
    input_paths = map(unquote, source_df.inputFiles())
    relative_paths = [
        source_fs.qualify(path).removeprefix(f"{source.root}/") for path in input_paths
    ]
    if any("/" in path for path in relative_paths):
        return False
    target_fs = FileSystem(spark, target_table.folder)
    with target_fs.temporary_folder(target_table.path) as staging:
        staging_table = Table(spark, staging, "rows")
        target_fs.make_folder(staging_table.path)
        if not source.copy_on_executors(relative_paths, staging_table.path):
            return False
        staged_df = staging_table.read()
        if (
            staged_df.schema != source_df.schema
            or staged_df.count() != source_df.count()
        ):
            return False
        target_fs.rename(
            staging_table.path, f"{target_table.path}/{PARTITION_COLUMN}=1"
        )
    return True


def _normalize_exported_rows(
    exported_df: DataFrame, renames: Mapping[str, str], former_landing: str | None
) -> DataFrame:
    df = exported_df.toDF(
        *column_names(exported_df.columns, {PARTITION_COLUMN}, renames)
    )
    if (INGESTION_TS, "timestamp") in df.dtypes:
        df = df.withColumn(INGESTION_TS, to_utc_ntz(INGESTION_TS))
    if former_landing:
        path = col("source_file_path")
        prefix = former_landing.rstrip("/") + "/"
        relative_path = when(
            path.startswith(prefix), substr(path, lit(len(prefix) + 1))
        )
        df = df.withColumn("source_file_path", relative_path.otherwise(path))
    return df
