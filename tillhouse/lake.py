"""Lake table definitions: names, locations and partitioning."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.entities import (
    BRONZE_LINEAGE,
    INGESTION_TS,
    SILVER_LINEAGE,
    TRANSACTIONS,
    Entity,
)
from tillhouse.functions.columns import to_ddl
from tillhouse.functions.dates import year_month
from tillhouse.operators.stored_history import StoredHistory
from tillhouse.operators.upsert import UpsertTable
from tillhouse.session import run_concurrently
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import PARTITION_COLUMN, Table, empty_dataframe

CHECKPOINT_DIR = "_checkpoints"


class StreamedLakeError(RuntimeError):
    """Raised when a job would rewrite a bronze layer that streaming queries read from."""


@dataclass(frozen=True)
class Lake:
    """Paths of the bronze, silver and gold layers under a common root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


def ensure_not_streamed(spark: SparkSession, lake: Lake) -> None:
    """Raise `StreamedLakeError` if silver or gold contains streaming checkpoints.

    Streams track bronze by file and would reprocess the rows of a rewritten file as new data.
    """
    fs = FileSystem(spark, lake.root)
    if checkpoints := list(fs.paths(lake.root, f"{{silver,gold}}/{CHECKPOINT_DIR}/*")):
        raise StreamedLakeError(
            f"bronze can't be rewritten while streams follow it ({', '.join(checkpoints)}): set silver"
            " and gold aside, repair the lake, and start the streams on empty folders"
        )


def get_bronze_table(spark: SparkSession, bronze_dir: str, entity_name: str) -> Table:
    """Return an entity's bronze table, which has one partition per load."""
    return Table(spark, bronze_dir, f"{entity_name}_raw")


def read_bronze(
    spark: SparkSession,
    bronze_dir: str,
    entity: Entity,
    load_ids: Collection[int] | None = None,
) -> DataFrame:
    """Read an entity's bronze rows for all or selected loads; empty if nothing is loaded yet."""
    table = get_bronze_table(spark, bronze_dir, entity.name)
    if table.exists():
        return table.read(load_ids)
    # Fail on a mistyped path rather than treating it as an empty lake.
    if not FileSystem(spark, bronze_dir).exists(bronze_dir):
        raise FileNotFoundError(f"there is no bronze layer at {bronze_dir}")
    return empty_dataframe(
        spark, to_ddl({**dict.fromkeys(entity.columns, "string"), **BRONZE_LINEAGE})
    )


def get_latest_transactions_table(
    spark: SparkSession, folder: str, name: str = "transactions"
) -> UpsertTable:
    """Return the table holding each transaction's latest record, partitioned by ingestion month."""
    table = Table(spark, folder, name)
    return UpsertTable(table, TRANSACTIONS.key, INGESTION_TS, year_month(INGESTION_TS))


class SilverTransactions:
    """Silver storage for transactions, holding the latest record per key."""

    def __init__(self, spark: SparkSession, silver_dir: str):
        self.latest = get_latest_transactions_table(spark, silver_dir)
        self.tables = [self.latest.table]

    def rebuild(self, records: DataFrame) -> None:
        """Overwrite the table with the latest of the typed `records` for each transaction."""
        self.latest.rebuild(records)

    def merge(self, records: DataFrame, increment: int) -> None:
        """Upsert new records. The upsert is order-independent, so `increment` is unused."""
        self.latest.upsert(records)


class SilverDimension:
    """Silver storage for a dimension: all typed source records and their SCD2 history.

    Changes are ordered by ingestion time. Lineage columns are excluded from change detection, so
    resending an unchanged row does not create a new version.
    """

    def __init__(self, spark: SparkSession, silver_dir: str, dimension: Entity):
        self.source = Table(spark, silver_dir, f"{dimension.name}_source")
        scd2_table = Table(spark, silver_dir, f"{dimension.name}_scd2")
        self.history = StoredHistory(
            scd2_table, [dimension.key], INGESTION_TS, SILVER_LINEAGE
        )
        self.tables = [self.source, scd2_table]

    def rebuild(self, records: DataFrame) -> None:
        """Rebuild the source and history tables from the typed `records`."""
        writes = [
            partial(self.source.replace, records.withColumn(PARTITION_COLUMN, lit(0))),
            partial(self.history.rebuild, records),
        ]
        run_concurrently(records.sparkSession, writes)

    def merge(self, records: DataFrame, increment: int) -> None:
        """Add new records to the source table and merge them into the history.

        `increment` is an increasing sequence number. Retrying the latest increment overwrites its
        partition in the source table instead of duplicating rows.
        """
        previous = (
            self.source.read(range(increment), records.schema)
            if increment
            else records.limit(0)
        )
        writes = [
            partial(self.source.put_part, records, increment),
            partial(self.history.merge, records, previous),
        ]
        run_concurrently(records.sparkSession, writes)


def get_silver_tables(
    spark: SparkSession, silver_dir: str, entity: Entity
) -> SilverTransactions | SilverDimension:
    """Return an entity's silver tables. Both return types support `rebuild` and `merge`."""
    if entity is TRANSACTIONS:
        return SilverTransactions(spark, silver_dir)
    return SilverDimension(spark, silver_dir, entity)
