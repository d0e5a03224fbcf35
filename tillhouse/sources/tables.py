"""Named Parquet tables, written with Spark's built-in writer.

A table named `sales` is stored at `<layer>/sales.parquet`. Incrementally updated tables are
partitioned by a single integer column, `table_part`, so an update rewrites only the affected
partitions. What a partition represents depends on the table: a load in bronze, a month of
transactions, or the open versions in a history table. A lake supports one writer at a time.

In a keyed table, a new partition can also supersede individual rows in older partitions. It stores
their keys as tombstones in a hidden folder, and readers filter those rows out (merge-on-read) until
compaction removes them.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.functions.columns import literal_column
from tillhouse.operators.key_filter import KeyBloomFilter
from tillhouse.session import run_concurrently, unsorted_writes
from tillhouse.sources.filesystem import FileSystem, FolderSize, escape_glob
from tillhouse.sources.scratch import scratch_folder, splittable_writer

PARTITION_COLUMN = "table_part"

# Partitions that supersede rows are numbered from this value, above all monthly partitions.
FIRST_INCREMENT = 1_000_000

# Maximum on-disk size of tombstones to broadcast, equivalent to a few million keys.
MAX_BROADCAST_BYTES = 16 * 2**20

_VISIBLE_FILES_GLOB = "[^_.]*"
_SUPERSEDED = "_superseded"
_SUPERSEDED_PARTITION = "of_part"


class Supersession(NamedTuple):
    """A `folder` of tombstones for rows in partition `older` superseded by partition `newer`."""

    newer: int
    older: int
    folder: str


class CorruptTableError(RuntimeError):
    """A write was interrupted while replacing files, so the table must be rebuilt."""


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_row = lit(None).cast(_as_struct(schema)).alias("row")
    return spark.range(1).select(null_row).select("row.*").limit(0)


def distinct_partitions(rows: DataFrame) -> list[int]:
    """Return the sorted partition numbers in `rows`, collecting only one value per partition."""
    return sorted(rows.select(collect_set(PARTITION_COLUMN)).first()[0])


def store(rows: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Overwrite the table `name` in `folder` (scratch storage if None) and read it back."""
    spark = rows.sparkSession
    table = Table(spark, folder or scratch_folder(spark), name)
    table.replace(rows)
    return table.read(schema=rows.schema)


class Table:
    """A handle to the table `name` in the layer `folder`. The table need not exist yet.

    Parquet has no transactions, so a marker file is kept next to the table while a write replaces
    files. A leftover marker tells later runs that the table may be unsafe to read or update.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.path = f"{folder}/{name}.parquet"
        self._marker = f"{folder}/_{name}.writing"
        self._empty_key_list = f"{self.path}/{_SUPERSEDED}/{_SUPERSEDED_PARTITION}=none"
        self._files = FileSystem(spark, folder)

    def exists(self) -> bool:
        return self._files.is_file(self.path) or any(
            self._files.names(self.path, _VISIBLE_FILES_GLOB)
        )

    def is_damaged(self) -> bool:
        """Return whether a write started modifying the table's files and did not finish."""
        marker_text = self._files.read_text(self._marker)
        if marker_text is None:
            return False
        if not marker_text:
            return True
        files_before = {
            int(partition): name for partition, name in json.loads(marker_text).items()
        }
        return files_before != self._first_files(files_before)

    def refuse_damage(self) -> None:
        if self.is_damaged():
            raise CorruptTableError(f"an interrupted write left {self.path} incomplete")

    def is_mergeable(self) -> bool:
        """Return whether changes can be merged: the table exists, is partitioned and is intact."""
        return bool(self.parts()) and not self.is_damaged()

    def parts(self) -> list[int]:
        """Return the sorted partition numbers; empty if the table is missing or unpartitioned."""
        return sorted(
            map(
                _parse_partition_number,
                self._files.names(self.path, f"{PARTITION_COLUMN}=*"),
            )
        )

    def size(self) -> int:
        """Return the table's size in bytes, or 0 if it does not exist."""
        return self._files.size(self.path).bytes if self._files.exists(self.path) else 0

    def part_size(self, partition: int) -> FolderSize:
        """Return a partition's file count and size in bytes."""
        return self._files.size(self._part_path(partition))

    def supersessions(self) -> list[Supersession]:
        """Return the tombstone folders that have not been compacted yet."""
        if not self.key_list_pattern():
            return []
        folders = self._files.paths(
            self.path, f"{PARTITION_COLUMN}=*/{_SUPERSEDED}/{_SUPERSEDED_PARTITION}=*"
        )
        return [
            Supersession(*map(_parse_partition_number, path.split("/")[-3::2]), path)
            for path in folders
        ]

    def key_list_pattern(self) -> str | None:
        """Return a glob for current and future tombstone folders, or None if there is no key."""
        if not self._files.exists(self._empty_key_list):
            return None
        return f"{escape_glob(self.path)}/{{{_SUPERSEDED},{PARTITION_COLUMN}=*/{_SUPERSEDED}}}/{_SUPERSEDED_PARTITION}=*"

    def unfolded_parts(self) -> set[int]:
        """Return partitions with superseded rows or tombstones. They must be rewritten together."""
        return {
            partition
            for newer, older, _ in self.supersessions()
            for partition in (newer, older)
        }

    def read(
        self,
        parts: Collection[int] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the table or the given partitions. Pass `schema` to skip schema inference."""
        return self.read_with_part(parts, schema).drop(PARTITION_COLUMN)

    def read_with_part(
        self,
        parts: Collection[int] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Like `read`, but include the partition column if the table is partitioned."""
        self.refuse_damage()
        reader, existing = self.spark.read, self.parts()
        if not existing:
            return (reader.schema(schema) if schema else reader).parquet(
                escape_glob(self.path)
            )

        # The last partition has every column (see `append`), so schema merging is unnecessary.
        schema = (
            schema
            or self.spark.read.parquet(
                escape_glob(self._part_path(existing[-1]))
            ).schema
        )
        fields = [
            field for field in _as_struct(schema) if field.name != PARTITION_COLUMN
        ]
        schema = StructType([*fields, StructField(PARTITION_COLUMN, IntegerType())])
        selected = {
            partition for partition in existing if parts is None or partition in parts
        }
        supersessions = [
            entry for entry in self.supersessions() if entry.older in selected
        ]
        if not supersessions:
            return self._scan(None if parts is None else selected, schema)
        unaffected_rows = self._scan(
            selected - {entry.older for entry in supersessions}, schema
        )
        return unaffected_rows.union(self._remaining_rows(supersessions, schema))

    def replace(self, rows: DataFrame, key: str | None = None) -> None:
        """Overwrite the table's data and schema, partitioning it if `rows` has a partition column.

        The rows are first written to a staging folder, so the table stays readable during that
        write and is unchanged if it fails. The staged files are then moved into place. Pass `key`
        if individual rows will later be superseded.
        """
        with self._files.temporary_folder(self.folder) as staging:
            staged = Table(self.spark, staging, self.name)
            partition_columns = (
                [PARTITION_COLUMN] if PARTITION_COLUMN in rows.columns else []
            )
            with unsorted_writes(rows.sparkSession):
                splittable_writer(rows).parquet(
                    staged.path, partitionBy=partition_columns
                )
            staged._keep_schema(rows)
            if key:
                staged._declare_key(rows.select(literal_column(key), PARTITION_COLUMN))
            if self._files.exists(self.path) or self._files.exists(self._marker):
                self._overwrite_with(staged)
            else:
                self._files.rename(staged.path, self.path)

    def create(self, rows: DataFrame, key: str | None = None) -> None:
        """Write the first increment via `replace`, rejecting a corrupt or unpartitioned table."""
        self.refuse_damage()
        self._refuse_single_piece()
        self.replace(rows, key)

    def supersede(self, superseded_keys: DataFrame, rows: DataFrame) -> None:
        """Atomically add `rows` and tombstone the (key, partition) pairs in `superseded_keys`."""
        self.refuse_damage()
        self._refuse_single_piece()
        self._declare_key(superseded_keys)
        partition = max([FIRST_INCREMENT - 1, *self.parts()]) + 1
        with self._files.temporary_folder(self.path) as staging:
            key_writer = superseded_keys.withColumn(
                _SUPERSEDED_PARTITION, col(PARTITION_COLUMN)
            ).write.partitionBy(_SUPERSEDED_PARTITION)
            writers = {
                f"{staging}/rows": splittable_writer(rows),
                f"{staging}/lists": key_writer,
            }
            run_concurrently(
                self.spark,
                [partial(writer.parquet, path) for path, writer in writers.items()],
            )
            self._files.rename(f"{staging}/lists", f"{staging}/rows/{_SUPERSEDED}")
            self._files.rename(f"{staging}/rows", self._part_path(partition))

    def read_note(self, name: str) -> str | None:
        """Read a metadata value that a job stored with the table. Replacing the table clears it."""
        return self._files.read_text(f"{self.path}/_{name}") or None

    def write_note(self, name: str, text: str) -> None:
        self._files.write_text(f"{self.path}/_{name}", text)

    def replace_parts(self, rows: DataFrame, parts: Collection[int]) -> None:
        """Overwrite the partitions in `parts` with `rows`, leaving other partitions unchanged.

        `rows` may be derived from this table: Spark replaces the files only after every task has
        succeeded, so executor loss or job failure leaves the existing partitions intact.
        """
        self.refuse_damage()
        if not parts:
            return
        self._refuse_single_piece()
        if not self.unfolded_parts() <= set(parts):
            raise ValueError(
                f"the parts of {self.path} with superseded rows must all be rewritten"
            )
        files_before = self._first_files(parts)
        with self._files.marker(self._marker, json.dumps(files_before)):
            writer = splittable_writer(rows).option("partitionOverwriteMode", "dynamic")
            with unsorted_writes(rows.sparkSession):
                writer.parquet(
                    self.path, mode="overwrite", partitionBy=PARTITION_COLUMN
                )
            # Dynamic overwrite skips partitions that receive no rows, so clear them explicitly.
            for partition, name in self._first_files(parts).items():
                if name and name == files_before[partition]:
                    self._write_empty_part(partition, rows)
            self._keep_schema(rows)

    def append(self, rows: DataFrame) -> int:
        """Atomically append `rows` as a new partition and return its number.

        Columns are matched by name. New columns extend the schema, and missing ones are null.
        """
        self._refuse_single_piece()
        existing = self.parts()
        if existing:
            rows = self.read(parts=()).unionByName(rows, allowMissingColumns=True)
        partition = max(existing, default=0) + 1
        self._add_part(rows, partition)
        return partition

    def put_part(self, rows: DataFrame, partition: int) -> None:
        """Overwrite one partition with `rows`, or create it atomically if it does not exist."""
        if self._files.exists(self._part_path(partition)):
            self.replace_parts(
                rows.withColumn(PARTITION_COLUMN, lit(partition)), [partition]
            )
            return
        self.refuse_damage()
        self._refuse_single_piece()
        self._add_part(rows, partition)

    def _overwrite_with(self, staged: Table) -> None:
        with self._files.marker(self._marker, ""):
            empty_df = empty_dataframe(self.spark, f"value int, {PARTITION_COLUMN} int")
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(self.path, mode="overwrite", partitionBy=PARTITION_COLUMN)
            for name in self._files.names(
                staged.path, f"{{{_VISIBLE_FILES_GLOB},{_SUPERSEDED}}}"
            ):
                self._files.rename(f"{staged.path}/{name}", f"{self.path}/{name}")

    def _scan(self, parts: Collection[int] | None, schema: StructType) -> DataFrame:
        paths = (
            [self.path]
            if parts is None
            else [self._part_path(partition) for partition in sorted(parts)]
        )
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(escape_glob, paths))

    def _remaining_rows(
        self, supersessions: Collection[Supersession], schema: StructType
    ) -> DataFrame:
        """Read the older partitions in `supersessions`, excluding superseded rows."""
        folders = [entry.folder for entry in supersessions]
        keys = self.spark.read.parquet(
            *map(escape_glob, folders), recursiveFileLookup=True
        )
        key = keys.schema[0]
        keys = keys.toDF("_key", "_part")
        schema_with_key = (
            schema if key.name in schema.names else StructType([key, *schema])
        )
        join_condition = [
            literal_column(key.name).eqNullSafe(col("_key")),
            col(PARTITION_COLUMN) == col("_part"),
        ]
        rows = self._scan({entry.older for entry in supersessions}, schema_with_key)
        if (
            sum(self._files.size(folder).bytes for folder in folders)
            <= MAX_BROADCAST_BYTES
        ):
            rows = rows.join(broadcast(keys), join_condition, "anti")
        else:
            bloom_filter = KeyBloomFilter.of(keys, "_key")
            key_column = literal_column(key.name)
            unmatched_rows = bloom_filter.passing(rows, key_column).join(
                keys, join_condition, "anti"
            )
            rows = bloom_filter.others(rows, key_column).union(unmatched_rows)
        return rows.select(*map(literal_column, schema.names))

    def _declare_key(self, keys: DataFrame) -> None:
        if not self.key_list_pattern():
            empty_dataframe(self.spark, keys.schema).write.parquet(self._empty_key_list)

    def _add_part(self, rows: DataFrame, partition: int) -> None:
        with self._files.temporary_folder(self.path) as staging:
            splittable_writer(rows).parquet(f"{staging}/rows")
            self._files.rename(f"{staging}/rows", self._part_path(partition))

    def _refuse_single_piece(self) -> None:
        if (
            not any(self._files.names(self.path, f"{PARTITION_COLUMN}=*"))
            and self.exists()
        ):
            raise ValueError(f"can't add to {self.path}: it is not divided into parts")

    def _part_path(self, partition: int) -> str:
        return f"{self.path}/{PARTITION_COLUMN}={partition}"

    def _first_files(self, parts: Iterable[int]) -> dict[int, str | None]:
        """Return the name of the first data file in each partition.

        Every write generates new file names, so one name is enough to detect an overwrite.
        """
        return {
            partition: next(
                self._files.names(self._part_path(partition), _VISIBLE_FILES_GLOB), None
            )
            for partition in parts
        }

    def _keep_schema(self, rows: DataFrame) -> None:
        """Preserve the schema after an empty partitioned write, which produces no data files."""
        if not self.exists():
            self._write_empty_part(0, rows)

    def _write_empty_part(self, partition: int, template_df: DataFrame) -> None:
        empty_df = empty_dataframe(self.spark, template_df.schema).drop(
            PARTITION_COLUMN
        )
        empty_df.write.parquet(self._part_path(partition), mode="overwrite")


def _parse_partition_number(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
