"""Track the source files ingested into a bronze table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.entities import INGESTION_TS
from tillhouse.sources.tables import PARTITION_COLUMN, Table, empty_dataframe

_LINEAGE_SCHEMA = (
    f"source_file_path string, snapshot_batch string, {INGESTION_TS} timestamp_ntz"
)
_SCHEMA = f"{_LINEAGE_SCHEMA}, row_count bigint, {PARTITION_COLUMN} int"


class FileLedger:
    """A summary of a bronze table by load and source file, used to avoid full table scans.

    The bronze table remains the source of truth. Loads missing from the ledger are summarized on
    demand, so results stay correct even if the ledger lags behind or is lost.
    """

    def __init__(self, bronze_table: Table):
        self._raw = bronze_table
        self._table = Table(bronze_table.spark, f"{bronze_table.path}/_ledger", "files")

    def read(self, load_ids: Collection[int] | None = None) -> DataFrame:
        """Return one row per load and file, with its batch label, ingestion time and row count."""
        stored_load_ids = self._raw.parts()
        if not stored_load_ids:
            if not self._raw.exists():
                return empty_dataframe(self._raw.spark, _SCHEMA)
            return _summarise(
                self._raw.read(schema=_LINEAGE_SCHEMA).withColumn(
                    PARTITION_COLUMN, lit(0)
                )
            )
        requested = set(stored_load_ids if load_ids is None else load_ids)
        recorded = requested & self._listed_loads()
        if not recorded:
            return self._summary_of(requested)
        files = self._table.read_with_part(schema=_SCHEMA).filter(
            col(PARTITION_COLUMN).isin(recorded)
        )
        return (
            files
            if recorded == requested
            else files.unionByName(self._summary_of(requested - recorded))
        )

    def catch_up(self) -> None:
        """Backfill summaries for loads missing from the ledger."""
        if missing_load_ids := set(self._raw.parts()) - self._listed_loads():
            self.refresh(missing_load_ids)

    def refresh(self, load_ids: Collection[int]) -> None:
        """Recompute and store the summaries of the given loads after their rows have changed."""
        if self._table.is_damaged():
            self._table.replace(self._summary_of(self._raw.parts()))
            return
        for load_id in load_ids:
            self._table.put_part(
                self._summary_of([load_id]).drop(PARTITION_COLUMN), load_id
            )

    def _listed_loads(self) -> set[int]:
        return set() if self._table.is_damaged() else set(self._table.parts())

    def _summary_of(self, load_ids: Collection[int]) -> DataFrame:
        return _summarise(self._raw.read_with_part(load_ids, _LINEAGE_SCHEMA))


def _summarise(df: DataFrame) -> DataFrame:
    return df.groupBy("source_file_path", "snapshot_batch", PARTITION_COLUMN).agg(
        F.max(INGESTION_TS).alias(INGESTION_TS), count("*").alias("row_count")
    )
