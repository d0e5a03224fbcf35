"""Detect landing files that were modified after ingestion, and replace their rows in all layers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillhouse.entities import (
    BRONZE_LINEAGE,
    ENTITIES,
    INGESTION_TS,
    RETAIL_RULES,
    Entity,
    EntityRule,
)
from tillhouse.functions.columns import literal_column
from tillhouse.lake import (
    Lake,
    get_bronze_table,
    ensure_not_streamed,
    get_silver_tables,
)
from tillhouse.plans.bronze import LoadOptions, read_as_loaded
from tillhouse.plans.erasure import ensure_not_erased
from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.rollback import Rollback
from tillhouse.plans.silver import update_silver
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import Landing, paginate_by_arrival, with_routing
from tillhouse.sources.ledger import FileLedger
from tillhouse.sources.scratch import materialize, temporary_folder
from tillhouse.sources.tables import PARTITION_COLUMN, empty_dataframe
from tillhouse.task_size import small_tasks

_PATH_COLUMN = "source_file_path"
_DIFF_SCHEMA = "file_path string, rows_removed bigint, rows_added bigint"


def reload_rewritten_files(
    spark: SparkSession,
    landing: str,
    lake: str,
    rules: Sequence[EntityRule] = RETAIL_RULES,
    options: LoadOptions = LoadOptions(),
    landing_is_erased: bool = False,
) -> DataFrame:
    """Compare each ingested landing file with its bronze rows, and reload the files that differ.

    Ingestion tracks files by path only, so it misses in-place edits. This job compares the rows,
    ignoring order. Reloaded rows keep the original ingestion timestamp, so later loads still take
    precedence, and silver and gold match a full rebuild. New files are not ingested. New rows are
    written before the old ones are deleted, so an interrupted run can be completed by rerunning it.

    A lake from which customers were erased is rejected, unless `landing_is_erased` confirms that
    they were also erased from the landing files.

    Returns one row per file: its `status` (error, unchanged or reloaded), `rows_removed`,
    `rows_added`, and `silver_rows`, the number of silver rows that now originate from it.
    """
    landing_zone = Landing(spark, landing)
    layers = Lake(lake)
    ensure_not_streamed(spark, layers)
    if not landing_is_erased:
        ensure_not_erased(spark, layers)
    files = with_routing(landing_zone.list_files(), rules)
    update_silver(spark, layers.bronze, layers.silver)
    max_table_size = max(
        get_bronze_table(spark, layers.bronze, entity.name).size()
        for entity in ENTITIES
    )
    with small_tasks(spark, max_table_size), temporary_folder(spark) as scratch:
        reload = _Reload(landing_zone, layers, options, scratch)
        results = run_concurrently(
            spark, [partial(reload.run, entity, files) for entity in ENTITIES]
        )
        update_silver(spark, layers.bronze, layers.silver)
        refresh_gold(spark, layers.silver, layers.gold)
        return materialize(
            reduce(DataFrame.union, map(reload.report, ENTITIES, results))
        )


class _Reload:
    """Runs the steps of a reload, one entity at a time."""

    def __init__(
        self, landing: Landing, lake: Lake, options: LoadOptions, scratch: str
    ):
        self._spark = landing.spark
        self._landing = landing
        self._lake = lake
        self._options = options
        self._scratch = scratch

    def run(self, entity: Entity, files: DataFrame) -> DataFrame:
        """Repair bronze, delete the stale rows from silver, and return the compared files."""
        ledger_df = FileLedger(
            get_bronze_table(self._spark, self._lake.bronze, entity.name)
        ).read()
        loads_by_file = ledger_df.groupBy(col(_PATH_COLUMN).alias("file_path")).agg(
            F.max(INGESTION_TS).alias("loaded_at"),
            collect_set(PARTITION_COLUMN).alias("loads"),
        )
        ingested_files = files.filter(col("entity_name") == entity.name).join(
            loads_by_file, "file_path"
        )
        ingested_files = materialize(
            self._landing.with_headers(ingested_files, lit(True)), self._scratch
        )
        diff_df = empty_dataframe(self._spark, _DIFF_SCHEMA)
        for page in paginate_by_arrival(
            ingested_files.filter(isnull("error")), self._options.files_per_load
        ):
            diff_df = diff_df.union(self._mend(entity, page))
        return ingested_files.join(diff_df, "file_path", "left")

    def report(self, entity: Entity, files: DataFrame) -> DataFrame:
        silver_df = (
            get_silver_tables(self._spark, self._lake.silver, entity).tables[0].read()
        )
        silver_counts = (
            silver_df.groupBy(_PATH_COLUMN).count().toDF("file_path", "silver_rows")
        )
        status = (
            when(isnotnull("error"), "error")
            .when(isnull("rows_added"), "unchanged")
            .otherwise("reloaded")
        )
        metrics = [
            zeroifnull(name).alias(name)
            for name in ("rows_removed", "rows_added", "silver_rows")
        ]
        files_with_counts = files.join(silver_counts, "file_path", "left")
        return files_with_counts.select(
            "file_path", "entity_name", status.alias("status"), *metrics
        )

    def _mend(self, entity: Entity, files: Sequence[Row]) -> DataFrame:
        bronze_table = get_bronze_table(self._spark, self._lake.bronze, entity.name)
        non_empty_files = [file for file in files if file.has_rows]
        load_times = [file.loaded_at for file in non_empty_files]
        landing_df = read_as_loaded(
            self._landing,
            non_empty_files,
            load_times,
            self._options.renames,
            self._scratch,
        )
        bronze_df = bronze_table.read({load for file in files for load in file.loads})
        bronze_df = bronze_df.filter(
            col(_PATH_COLUMN).isin([file.file_path for file in files])
        )
        diff_df = materialize(_diff_files(bronze_df, landing_df), self._scratch)
        if changed_paths := [file.file_path for file in diff_df.collect()]:
            is_changed = col(_PATH_COLUMN).isin(changed_paths)
            load = bronze_table.append(landing_df.filter(is_changed))
            Rollback(self._spark, self._lake, is_changed, self._scratch).run(
                entity, load
            )
        return diff_df


def _diff_files(bronze_df: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Count the rows removed from and added to each changed file, relative to bronze."""
    signed_df = bronze_df.withColumn("_sign", lit(-1)).unionByName(
        landing_df.withColumn("_sign", lit(1)), allowMissingColumns=True
    )
    data_columns = map(literal_column, signed_df.drop("_sign", *BRONZE_LINEAGE).columns)
    count_delta = col("_surplus")
    return (
        signed_df.groupBy(_PATH_COLUMN, *data_columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter(count_delta != 0)
        .groupBy(col(_PATH_COLUMN).alias("file_path"))
        .agg(
            F.sum(greatest(-count_delta, lit(0))).alias("rows_removed"),
            F.sum(greatest(count_delta, lit(0))).alias("rows_added"),
        )
    )
