"""Bronze to silver: typed source rows, deduplicated transactions, and SCD2 dimension histories."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tillhouse.entities import DIMENSIONS, ENTITIES, INGESTION_TS, TRANSACTIONS, Entity
from tillhouse.lake import (
    SilverDimension,
    get_latest_transactions_table,
    read_bronze,
    get_bronze_table,
    get_silver_tables,
)
from tillhouse.operators.conform import conform
from tillhouse.operators.history import START
from tillhouse.operators.summaries import IS_ROW, union_and_group_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.filesystem import FileSystem
from tillhouse.task_size import materialize_in_small_tasks, small_tasks

logger = logging.getLogger(__name__)


def update_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    full_refresh: bool = False,
    strict: bool = False,
) -> None:
    """Incrementally update the seven silver tables from bronze.

    Only unprocessed bronze loads are read. Each entity is checkpointed after its tables are
    written, and every step is idempotent, so an interrupted run can simply be rerun.
    An entity is built from all of bronze on its first run, on `full_refresh`, if one of its tables
    is missing or corrupt, or if its bronze table is an export that isn't partitioned by load.

    With `strict`, a value that doesn't parse fails the run instead of becoming null.
    """
    update = partial(_update_entity, spark, bronze, silver, full_refresh, strict)
    with small_tasks(
        spark, max(get_bronze_table(spark, bronze, e.name).size() for e in ENTITIES)
    ):
        run_concurrently(spark, [partial(update, entity) for entity in ENTITIES])


def _update_entity(
    spark: SparkSession,
    bronze: str,
    silver: str,
    full_refresh: bool,
    strict: bool,
    entity: Entity,
) -> None:
    target = get_silver_tables(spark, silver, entity)
    checkpoint = _LoadCheckpoint(spark, silver, entity)
    loads = get_bronze_table(spark, bronze, entity.name).parts()
    last_applied_load = checkpoint.read()
    can_merge = last_applied_load in loads and all(
        table.is_mergeable() for table in target.tables
    )

    if full_refresh or not can_merge:
        logger.info("building silver %s from all of bronze", entity.name)
        typed_df = conform(read_bronze(spark, bronze, entity, loads), entity, strict)
        checkpoint.write(None)
        target.rebuild(typed_df)
    elif new_loads := [load for load in loads if load > last_applied_load]:
        logger.info("merging loads %s into silver %s", new_loads, entity.name)
        typed_df = conform(
            read_bronze(spark, bronze, entity, new_loads), entity, strict
        )
        target.merge(typed_df, increment=new_loads[0])
    else:
        return
    checkpoint.write(max(loads, default=None))


class _LoadCheckpoint:
    """Tracks the last bronze load that was fully applied to an entity's silver tables."""

    def __init__(self, spark: SparkSession, silver: str, entity: Entity):
        self._files = FileSystem(spark, silver)
        self._path = f"{silver}/_progress/{entity.name}"

    def read(self) -> int | None:
        text = self._files.read_text(self._path)
        return int(text) if text else None

    def write(self, load: int | None) -> None:
        self._files.write_text(self._path, "" if load is None else str(load))


def describe_silver(spark: SparkSession, silver: str) -> DataFrame:
    """Return each silver table's row, distinct key and null key counts, and latest timestamp."""
    tables = [
        (
            get_latest_transactions_table(spark, silver).table,
            TRANSACTIONS.key,
            INGESTION_TS,
        )
    ]
    for dimension in DIMENSIONS:
        source, history = SilverDimension(spark, silver, dimension).tables
        tables += [
            (source, dimension.key, INGESTION_TS),
            (history, dimension.key, START),
        ]
    dfs_by_table = {
        table.name: table.read(schema=f"{key} string, {ts_column} timestamp_ntz").toDF(
            "id", "time"
        )
        for table, key, ts_column in tables
    }
    stats_df = union_and_group_by_name(dfs_by_table, "table_name").agg(
        count(IS_ROW).alias("row_count"),
        count_distinct("id").alias("key_count"),
        (count(IS_ROW) - count("id")).alias("null_key_rows"),
        F.max("time").alias("newest"),
    )
    return materialize_in_small_tasks(stats_df)
