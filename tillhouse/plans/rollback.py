"""Roll back faulty batches or files, leaving the lake as if they had never been ingested."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null

from tillhouse.entities import ENTITIES, TRANSACTIONS, Entity
from tillhouse.lake import (
    Lake,
    SilverDimension,
    get_latest_transactions_table,
    read_bronze,
    get_bronze_table,
    ensure_not_streamed,
)
from tillhouse.operators.conform import conform
from tillhouse.operators.joins import skew_join
from tillhouse.operators.key_filter import KeyBloomFilter
from tillhouse.operators.upsert import UpsertTable
from tillhouse.plans.silver import update_silver
from tillhouse.session import run_concurrently
from tillhouse.sources.ledger import FileLedger
from tillhouse.sources.scratch import materialize, temporary_folder
from tillhouse.sources.tables import PARTITION_COLUMN, Table, distinct_partitions


def roll_back_batch(spark: SparkSession, lake: str, batch: str) -> DataFrame:
    """Delete the rows of `batch` from bronze and repair silver. Gold must be refreshed afterwards.

    Only the affected keys are recomputed, and only the partitions containing them are rewritten.
    The batch is deleted from a table only after its downstream tables have been repaired, so an
    interrupted rollback can be completed by rerunning it. Any of the batch's files still in the
    landing folder are then treated as new: remove or correct them before the next load. A lake
    whose silver or gold is written by streaming jobs is rejected before anything is changed.

    Returns one row per silver table: `rows_before`, `rows_after`, and `rows_rewritten`, the number
    of rows that were not in the table before the rollback.
    """
    return _roll_back(spark, lake, col("snapshot_batch") == batch)


def roll_back_files(spark: SparkSession, lake: str, paths: Sequence[str]) -> DataFrame:
    """Like `roll_back_batch`, but for files, such as a duplicate that reverted later corrections."""
    return _roll_back(spark, lake, col("source_file_path").isin(list(paths)))


def _roll_back(spark: SparkSession, lake: str, is_faulty: Column) -> DataFrame:
    layers = Lake(lake)
    ensure_not_streamed(spark, layers)
    update_silver(spark, layers.bronze, layers.silver)
    with temporary_folder(spark) as scratch:
        rollback = Rollback(spark, layers, is_faulty, scratch)
        results_by_entity = run_concurrently(
            spark, [partial(rollback.run, entity) for entity in ENTITIES]
        )
    results = [
        result for entity_results in results_by_entity for result in entity_results
    ]
    return spark.createDataFrame(pa.Table.from_pylist(results))


class Rollback:
    """Runs the steps of a rollback. Each repair step returns the number of new rows it produced."""

    def __init__(
        self, spark: SparkSession, lake: Lake, is_faulty: Column, scratch: str
    ):
        self._spark = spark
        self._lake = lake
        self._is_faulty = is_faulty
        self._scratch = scratch

    def run(self, entity: Entity, excluded_load: int | None = None) -> list[dict]:
        """Roll back one entity, skipping `excluded_load`, a load not yet merged into silver."""
        if entity is TRANSACTIONS:
            target = get_latest_transactions_table(self._spark, self._lake.silver)
            results = [
                _repair_with_row_counts(
                    target.table, partial(self._restore_rows, target)
                )
            ]
        else:
            dimension = SilverDimension(self._spark, self._lake.silver, entity)
            results = [
                _repair_with_row_counts(
                    dimension.history.table, partial(self._redo_versions, dimension)
                ),
                _repair_with_row_counts(
                    dimension.source, partial(self._drop_from_source, dimension.source)
                ),
            ]
        self._drop_from_bronze(
            get_bronze_table(self._spark, self._lake.bronze, entity.name), excluded_load
        )
        return results

    def _restore_rows(self, target: UpsertTable) -> int:
        """Replace each faulty transaction with its latest non-faulty bronze row, if one exists."""
        typed_df = conform(
            read_bronze(self._spark, self._lake.bronze, TRANSACTIONS), TRANSACTIONS
        )
        existing_df = target.table.read_with_part(schema=typed_df.schema)
        affected_keys = existing_df.filter(self._is_faulty).select(
            col(target.key).alias("_key"), PARTITION_COLUMN
        )
        affected_keys = materialize(affected_keys, self._scratch)
        key_stats = affected_keys.select(F.min("_key"), F.max("_key"), count("*"))
        min_key, max_key, key_count = key_stats.first()
        if not key_count:
            return 0
        candidates = typed_df.filter(
            ~self._is_faulty & target.key_within(min_key, max_key)
        )
        candidates = KeyBloomFilter.of(affected_keys, "_key").passing(
            candidates, target.key
        )
        remaining_df = candidates.join(
            affected_keys, equal_null(target.key, "_key"), "semi"
        )
        restored_df = materialize(target.latest(remaining_df), self._scratch)
        target.table.supersede(
            affected_keys.withColumnRenamed("_key", target.key), restored_df
        )
        return restored_df.count()

    def _redo_versions(self, dimension: SilverDimension) -> int:
        """Rebuild the SCD2 versions of the affected keys from their non-faulty source rows."""
        history = dimension.history
        source_df = dimension.source.read()
        faulty_df = source_df.filter(self._is_faulty).select(*history.keys)
        affected_keys = materialize(faulty_df.distinct(), self._scratch)
        if affected_keys.isEmpty():
            return 0
        remaining_df = skew_join(
            source_df.filter(~self._is_faulty), affected_keys, history.keys, "semi"
        )
        versions = materialize(history.versions_of(remaining_df), self._scratch)
        old_versions = skew_join(
            history.table.read(schema=versions.schema),
            affected_keys,
            history.keys,
            "semi",
        )
        new_version_count = versions.exceptAll(old_versions).count()
        history.replace_keys(affected_keys, versions)
        return new_version_count

    def _drop_from_source(self, source: Table) -> int:
        existing_df = source.read_with_part()
        partitions = distinct_partitions(existing_df.filter(self._is_faulty))
        source.replace_parts(
            existing_df.filter(
                col(PARTITION_COLUMN).isin(partitions) & ~self._is_faulty
            ),
            partitions,
        )
        return 0

    def _drop_from_bronze(self, bronze_table: Table, excluded_load: int | None) -> None:
        ledger = FileLedger(bronze_table)
        if loads := set(distinct_partitions(ledger.read().filter(self._is_faulty))) - {
            excluded_load
        }:
            bronze_table.replace_parts(
                bronze_table.read_with_part(loads).filter(~self._is_faulty), loads
            )
            ledger.refresh(loads)


def _repair_with_row_counts(table: Table, repair: Callable[[], int]) -> dict:
    """Run `repair` and report the table's row counts before and after."""
    before_df = table.read()
    rows_before = before_df.count()
    rows_rewritten = repair()
    return {
        "table_name": table.name,
        "rows_before": rows_before,
        "rows_after": table.read(schema=before_df.schema).count(),
        "rows_rewritten": rows_rewritten,
    }
