"""Upserts into a table that holds the latest row per key, writing only the rows that change."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

from tillhouse.functions.columns import is_distinct_from, literal_column, struct_of
from tillhouse.operators.joins import is_broadcast_enabled
from tillhouse.operators.key_filter import KeyBloomFilter
from tillhouse.operators.ranking import latest_per_key, resolve_duplicate_keys
from tillhouse.sources.scratch import materialize, temporary_folder
from tillhouse.sources.tables import PARTITION_COLUMN, Table
from tillhouse.task_size import estimate_input_bytes, small_tasks

INSERTED_RUN = "inserted_run"
LAST_RUN = "last_run"

# Before image: a struct of the existing row and its partition, or null for a new key.
BEFORE = "_before"

# A broadcast table of this many 64-bit hashes takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True, eq=False)
class UpsertTable:
    """Maintains `table` as the result of `latest_per_key` over all rows upserted so far.

    Each increment is written as a new partition that supersedes the rows it updates. A rebuild or
    compaction partitions the rows by `part_of`, for example by ingestion month.
    """

    table: Table
    key: str
    sequence: str
    part_of: Column
    max_broadcast_keys: int = MAX_BROADCAST_KEYS

    def filed(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to `rows`."""
        return rows.withColumn(PARTITION_COLUMN, self.part_of)

    def latest(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        return latest_per_key(rows, [self.key], self.sequence, **aggregates)

    def key_within(self, min_key: object, max_key: object) -> Column:
        """Return a predicate for null or in-range keys that can be pushed down to Parquet."""
        key = col(self.key)
        return key.isNull() | key.between(lit(min_key), lit(max_key))

    def rebuild(self, rows: DataFrame) -> None:
        """Overwrite the table with the latest row per key in `rows`."""
        self.table.replace(
            self.filed(resolve_duplicate_keys(rows, self.key, self.latest)), self.key
        )

    def upsert(
        self, rows: DataFrame, enrich: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Insert new keys and replace superseded rows.

        A row that is older than the existing one is ignored, and ties are broken as in
        `latest_per_key`. Increments can therefore be applied in any order, and replaying one
        writes nothing.

        `enrich` may add columns to the rows. It is skipped where only their keys are read.
        """
        self._merge(rows, enrich(rows) if enrich else rows, self.latest)

    def upsert_run(self, rows: DataFrame, run_id: int) -> None:
        """Like `upsert`, for a table that tracks run lineage.

        `inserted_run` is the first run that contained the key, and `last_run` is the first run
        that contained the current row.
        """

        def deduplicate_with_lineage(
            candidates: DataFrame, **aggregates: Column
        ) -> DataFrame:
            # Ties go to the greatest row, so negate the run to keep the earlier of two duplicates.
            negated_run, aggregates[INSERTED_RUN] = -col(LAST_RUN), F.min(INSERTED_RUN)
            latest_rows = self.latest(
                candidates.withColumn(LAST_RUN, negated_run), **aggregates
            )
            return latest_rows.withColumn(LAST_RUN, negated_run)

        rows_with_run = rows.withColumns(
            {INSERTED_RUN: lit(run_id), LAST_RUN: lit(run_id)}
        )
        self._merge(rows, rows_with_run, deduplicate_with_lineage)

    def rivals(self, existing: DataFrame, rows: DataFrame) -> DataFrame:
        """Return the `existing` rows whose key appears in `rows`, plus rare hash collisions.

        Only the incoming key range is read: if keys increase over time, Parquet statistics prune
        all old files. The keys of a small increment are broadcast to avoid a shuffle. For a large
        one, a Bloom filter is applied first so that few existing rows are shuffled.
        """
        return self._matching(*self._in_range(existing, rows), rows)

    def contest(
        self, existing: DataFrame, keys: DataFrame, rows: DataFrame, scratch_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split `rows` by key conflict. `keys` has the same keys but is cheaper to read.

        Returns the candidates to deduplicate, including the `existing` rows with their before
        image, and the new rows whose keys are unique and can be inserted directly.
        """
        existing = materialize(existing, scratch_dir)
        return self._divided(
            existing, rows, self._repeated(existing, keys, scratch_dir)
        )

    def store_changes(self, latest_rows: DataFrame, inserts: DataFrame) -> None:
        """Write the `inserts` and any `latest_rows` that differ from their before image."""
        is_changed = is_distinct_from(
            struct_of(latest_rows.drop(BEFORE).columns),
            col(BEFORE).dropFields(PARTITION_COLUMN),
        )
        with temporary_folder(self.table.spark) as scratch_dir:
            changes = materialize(latest_rows.filter(is_changed), scratch_dir)
            if not (changes.isEmpty() and inserts.isEmpty()):
                superseded = changes.filter(isnotnull(BEFORE)).select(
                    self.key, f"{BEFORE}.{PARTITION_COLUMN}"
                )
                self.table.supersede(
                    superseded, changes.drop(BEFORE).unionByName(inserts)
                )

    def _merge(
        self, keys: DataFrame, rows: DataFrame, deduplicate: Callable[..., DataFrame]
    ) -> None:
        """Merge `rows` into the table. `keys` has the same keys but is cheaper to read."""
        spark = self.table.spark
        size_bytes = self.table.size() + estimate_input_bytes(keys)
        if not self.table.is_mergeable():
            initial_rows = resolve_duplicate_keys(rows, self.key, deduplicate, keys)
            with small_tasks(rows.sparkSession, size_bytes):
                self.table.create(self.filed(initial_rows), self.key)
            return
        existing, is_small = self._in_range(
            self.table.read_with_part(schema=rows.schema), keys
        )
        with small_tasks(spark, size_bytes), temporary_folder(spark) as scratch_dir:
            if is_small or not is_broadcast_enabled(spark):
                matched = self._matching(existing, is_small, keys)
                candidates, inserts = self.contest(matched, keys, rows, scratch_dir)
            else:
                # Both sides share one Bloom filter. False positives leave existing rows unchanged.
                duplicate_filter = self._repeated(existing, keys, scratch_dir)
                candidates, inserts = self._divided(
                    duplicate_filter.passing(existing, self.key), rows, duplicate_filter
                )
            self.store_changes(
                deduplicate(candidates, **{BEFORE: F.max(BEFORE)}), inserts
            )

    def _in_range(self, existing: DataFrame, rows: DataFrame) -> tuple[DataFrame, bool]:
        """Return `existing` rows in the key range of `rows`, and whether those keys fit a broadcast."""
        min_key, max_key, count = rows.select(
            F.min(self.key), F.max(self.key), F.count("*")
        ).first()
        return (
            existing.filter(self.key_within(min_key, max_key)),
            count <= self.max_broadcast_keys,
        )

    def _matching(
        self, existing: DataFrame, is_small: bool, rows: DataFrame
    ) -> DataFrame:
        key_hashes = rows.select(xxhash64(self.key).alias("_key_hash"))
        key_hashes = broadcast(key_hashes) if is_small else key_hashes.distinct()
        if not is_small:
            existing = KeyBloomFilter.of_shared(existing, rows, self.key).passing(
                existing, self.key
            )
        return existing.join(key_hashes, xxhash64(self.key) == col("_key_hash"), "semi")

    def _repeated(
        self, existing: DataFrame, keys: DataFrame, scratch_dir: str
    ) -> KeyBloomFilter:
        all_keys = existing.select(self.key).union(keys.select(self.key))
        return KeyBloomFilter.of_repeated(all_keys, self.key).stored(scratch_dir)

    def _divided(
        self, existing: DataFrame, rows: DataFrame, duplicate_filter: KeyBloomFilter
    ) -> tuple[DataFrame, DataFrame]:
        matched = with_before_image(existing).select(
            *map(literal_column, rows.columns), BEFORE
        )
        candidates = matched.unionByName(
            duplicate_filter.passing(rows, self.key), allowMissingColumns=True
        )
        return candidates, duplicate_filter.others(rows, self.key)


def with_before_image(existing: DataFrame) -> DataFrame:
    """Copy each row and its partition into the `BEFORE` struct, then drop the partition column."""
    return existing.withColumn(BEFORE, struct_of(existing.columns)).drop(
        PARTITION_COLUMN
    )
