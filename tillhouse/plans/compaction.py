"""Table maintenance: drop superseded rows and compact fragmented partitions into files sorted by key."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lag, lit, struct

from tillhouse.entities import DIMENSIONS
from tillhouse.lake import SilverDimension, get_latest_transactions_table
from tillhouse.operators.history import START
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import PARTITION_COLUMN, Table, distinct_partitions

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

# Cap rows per file: sorting them in a task can take 20x the file size in memory.
TARGET_FILE_ROWS = 2_000_000


def compact_silver(
    spark: SparkSession, silver: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the transactions table and the three dimension history tables without changing their data.

    Builds hash-partition rows by key, so each task writes a small file to every partition and every
    file spans the full key range. After compaction each file covers one key range, so upserts and
    lookups can skip other files using their statistics. Run this after a full refresh, then weekly.
    """
    transactions = get_latest_transactions_table(spark, silver)
    jobs = [
        partial(
            compact,
            transactions.table,
            [transactions.key],
            file_bytes,
            transactions.part_of,
        )
    ]
    for dimension in DIMENSIONS:
        history_table = SilverDimension(spark, silver, dimension).history.table
        jobs.append(partial(compact, history_table, [dimension.key, START], file_bytes))
    run_concurrently(spark, jobs)


def compact_gold(
    spark: SparkSession, gold: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the sales tables maintained by merges or streaming, if they exist."""
    sales, live_sales = (
        get_latest_transactions_table(spark, gold, name)
        for name in ("sales", "live_sales")
    )
    compact(sales.table, [sales.key], file_bytes, sales.part_of)
    # The stream maintains per-partition totals, so rows must stay in their current partitions.
    compact(live_sales.table, [live_sales.key], file_bytes)


def compact(
    table: Table,
    key: Sequence[str],
    file_bytes: int = TARGET_FILE_BYTES,
    part_of: Column | None = None,
) -> list[int]:
    """Rewrite partitions into files with non-overlapping key ranges and return the rewritten partition IDs.

    A partition is skipped only if it has no overlapping key ranges, excess files or superseded rows.
    If `part_of` is given, rows are also moved to the partition computed by that expression.
    `key` must be unique within the table so range partitioning distributes rows evenly across tasks.
    """
    sizes = {partition: table.part_size(partition) for partition in table.parts()}
    if not sizes:
        return []
    to_compact = table.unfolded_parts()
    row_counts = Counter(
        dict(table.read_with_part().groupBy(PARTITION_COLUMN).count().collect())
    )

    def estimate_file_count(partitions: Collection[int]) -> int:
        files_by_size = sum(sizes[p].bytes for p in partitions) / file_bytes
        return math.ceil(
            max(
                files_by_size, sum(row_counts[p] for p in partitions) / TARGET_FILE_ROWS
            )
        )

    # A task's range can extend into adjacent partitions, adding an extra file to each.
    to_compact |= {
        p for p, size in sizes.items() if size.files > 2 * estimate_file_count([p]) + 1
    }
    to_compact |= _find_unclustered_partitions(
        table, set(sizes) - to_compact, key, part_of
    )
    if not to_compact:
        return []
    partition_override = {} if part_of is None else {PARTITION_COLUMN: part_of}
    if partition_override:
        to_compact |= set(
            distinct_partitions(table.read(to_compact).withColumns(partition_override))
        )
    logger.info("compacting parts %s of %s", sorted(to_compact), table.name)
    num_tasks = estimate_file_count(to_compact & set(sizes))
    df = (
        table.read_with_part(to_compact)
        .withColumns(partition_override)
        .repartitionByRange(num_tasks, PARTITION_COLUMN, *key)
    )
    table.replace_parts(df.sortWithinPartitions(PARTITION_COLUMN, *key), to_compact)
    return sorted(to_compact)


def _find_unclustered_partitions(
    table: Table, parts: set[int], key: Sequence[str], part_of: Column | None
) -> set[int]:
    """Return the subset of `parts` with overlapping file key ranges or rows in the wrong partition."""
    is_misplaced = lit(False) if part_of is None else part_of != col(PARTITION_COLUMN)
    file_stats_df = (
        table.read_with_part(parts)
        .groupBy(PARTITION_COLUMN, input_file_name())
        .agg(
            F.min(struct(*key)).alias("least"),
            F.max(struct(*key)).alias("greatest"),
            F.max(is_misplaced).alias("misfiled"),
        )
    )
    overlaps = lag("greatest").over(
        Window.partitionBy(PARTITION_COLUMN).orderBy("least")
    ) >= col("least")
    return set(
        distinct_partitions(
            file_stats_df.withColumn("overlaps", overlaps).filter(
                "overlaps OR misfiled"
            )
        )
    )
