"""A persisted SCD Type 2 history that merges batches incrementally, in any order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    greatest,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tillhouse.operators.history import (
    END,
    START,
    build_history,
    has_key_and_sequence,
    get_current_versions,
)
from tillhouse.operators.joins import skew_join
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, temporary_folder
from tillhouse.sources.tables import PARTITION_COLUMN, Table, distinct_partitions

OPEN_PARTITION = 0

_LATEST = "newest"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True, eq=False)
class StoredHistory:
    """Maintains `table` as the result of `build_history` over all changes merged so far.

    Open versions share one partition, and versions closed by a merge are written to a new one. An
    in-order batch therefore never reads or rewrites closed versions.
    """

    table: Table
    keys: Sequence[str]
    sequence: str
    exclude: Sequence[str] = ()
    slice_by: Column | None = None

    def current(self) -> DataFrame:
        """Return the open version of each key without reading closed partitions."""
        return get_current_versions(self.table.read([OPEN_PARTITION]))

    def versions_of(self, changes: DataFrame, few_ties: bool = False) -> DataFrame:
        return build_history(
            changes, self.keys, self.sequence, self.exclude, self.slice_by, few_ties
        )

    def rebuild(self, changes: DataFrame) -> None:
        """Overwrite the table with the history built from a full change log."""
        versions = _assign_partition(
            self.versions_of(changes, few_ties=True), OPEN_PARTITION + 1
        )
        steps = [
            partial(self.table.replace, versions),
            partial(self._extent, changes, None),
        ]
        _, stats = run_concurrently(self.table.spark, steps)
        self.table.write_note(_LATEST, stats.newest or "")

    def merge(self, batch: DataFrame, earlier: DataFrame) -> None:
        """Merge `batch` into the history, given `earlier`, the log of previously merged changes.

        The table stores its highest sequence value as a watermark. Rows after it are applied to the
        open versions without reading the log. A key with a late-arriving row is rebuilt from the
        log, because versions collapse consecutive duplicates: A at time 1 and A at 3 form one
        version, but a late B at 2 must produce A, B, A. Rows already in the log cause no write.
        """
        batch = self._tracked(batch)
        earlier = self._tracked(earlier)
        watermark = self.table.read_note(_LATEST) if self.table.is_mergeable() else None
        if watermark is None:
            self.rebuild(earlier.unionByName(batch))
            return
        stats = self._extent(batch, watermark)
        if not stats.rows:
            return
        # Write the watermark first: if it runs ahead, a retry just takes the slower late-row path.
        self.table.write_note(_LATEST, stats.newest)
        if not stats.late_rows:
            self._continue(batch)
            return

        is_late = col(self.sequence) <= self._noted(watermark, batch)
        with temporary_folder(self.table.spark) as scratch_dir:
            unseen_late_rows = batch.filter(is_late).subtract(
                earlier.select(*batch.columns)
            )
            late_keys = materialize(
                unseen_late_rows.select(*self.keys).distinct(), scratch_dir
            )
            if not late_keys.isEmpty():
                replay_changes = skew_join(
                    earlier.unionByName(batch), late_keys, self.keys, "semi"
                )
                self._continue(
                    batch.filter(~is_late).unionByName(replay_changes),
                    rebuilt=late_keys,
                )
            elif stats.rows > stats.late_rows:
                self._continue(batch.filter(~is_late))

    def replace_keys(self, keys: DataFrame, versions: DataFrame) -> None:
        """Replace the full history of `keys`, which must be distinct, with `versions`."""
        unaffected = self.table.read([OPEN_PARTITION], versions.schema).join(
            keys, [*self.keys], "anti"
        )
        self._write(versions.unionByName(unaffected), rebuilt=keys)

    def _tracked(self, changes: DataFrame) -> DataFrame:
        untracked = [name for name in self.exclude if name != self.sequence]
        return changes.filter(has_key_and_sequence(self.keys, self.sequence)).drop(
            *untracked
        )

    def _noted(self, watermark_json: str | None, reference_df: DataFrame) -> Column:
        """Parse a JSON watermark using the sequence column's type in `reference_df`."""
        schema = reference_df.select(self.sequence).schema
        return from_json(
            lit(watermark_json).cast("string"), schema, _MICROSECOND_TIMESTAMP_OPTIONS
        )[self.sequence]

    def _extent(self, changes: DataFrame, watermark_json: str | None) -> Row:
        """Count `rows` and `late_rows` (at or before the watermark); `newest` is the new watermark."""
        sequence = col(self.sequence)
        watermark = self._noted(watermark_json, changes)
        new_watermark = F.max(greatest(sequence, watermark))
        new_watermark_json = to_json(
            struct(new_watermark.alias(self.sequence)), _MICROSECOND_TIMESTAMP_OPTIONS
        )
        return changes.select(
            count("*").alias("rows"),
            count_if(sequence <= watermark).alias("late_rows"),
            when(new_watermark.isNotNull(), new_watermark_json).alias("newest"),
        ).first()

    def _continue(self, changes: DataFrame, rebuilt: DataFrame | None = None) -> None:
        """Apply `changes` on top of the open versions, treating each as a change at its start."""
        schema = changes.withColumnRenamed(self.sequence, START).schema
        open_versions = self.table.read([OPEN_PARTITION], schema).withColumnRenamed(
            START, self.sequence
        )
        self._write(self.versions_of(changes.unionByName(open_versions)), rebuilt)

    def _write(self, versions: DataFrame, rebuilt: DataFrame | None) -> None:
        """Write `versions` and delete the previously stored closed versions of `rebuilt` keys.

        `versions` must include every open version, because the open partition is overwritten.
        """
        stored_partitions = self.table.parts()
        schema = versions.schema
        new_partition = max(stored_partitions) + 1
        partitions = [OPEN_PARTITION, new_partition]
        df = _assign_partition(versions, new_partition)
        if rebuilt is not None:
            closed = self.table.read_with_part(
                set(stored_partitions) - {OPEN_PARTITION}, schema
            )
            stale_partitions = distinct_partitions(
                skew_join(closed, rebuilt, self.keys, "semi")
            )
            retained = skew_join(
                closed.filter(col(PARTITION_COLUMN).isin(stale_partitions)),
                rebuilt,
                self.keys,
                "anti",
            )
            df = df.unionByName(retained)
            partitions = partitions + stale_partitions
        self.table.replace_parts(df, partitions)


def _assign_partition(versions: DataFrame, closed_partition: int) -> DataFrame:
    return versions.withColumn(
        PARTITION_COLUMN, when(isnull(END), OPEN_PARTITION).otherwise(closed_partition)
    )
