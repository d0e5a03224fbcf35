"""Uniform random shuffling into exact-size shards, using a single exchange of the rows.

Based on Gustedt, "Efficient sampling of random permutations" (2008). Under a uniform permutation,
the row counts sent from each source partition to each target block are hypergeometrically
distributed. Sampling these counts, permuting each source, exchanging, and permuting each target
therefore makes every ordering equally likely. Each shard consists of many target blocks, so no task
holds an entire shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    rand,
    row_number,
    shiftright,
    xxhash64,
)

from tillhouse.llm.corpus import POSITION_BITS, row_address, row_struct
from tillhouse.llm.kernels.hypergeometric import sample_shuffle_matrix_row
from tillhouse.llm.steps import get_shuffle_partitions, stored
from tillhouse.sources.filesystem import escape_glob


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row. Each output partition holds consecutive slots of a single
    shard. The order is deterministic for a given seed, input partitioning and number of shuffle
    partitions.

    Assignment is independent of row values, so nulls, long texts and duplicates need no special
    handling. All columns are preserved, except that existing `shard` and `slot` columns are
    overwritten. Empty input returns an empty result. The permuted source partitions are
    materialized so that task retries are deterministic, and only one count per partition is
    collected to the driver.
    """
    if shards < 1 or seed < 0:
        raise ValueError(
            "there must be at least one shard, and the seed can't be negative"
        )
    spark = df.sparkSession
    permuted = stored(
        df.select(row_struct())
        .sortWithinPartitions(rand(seed))
        .select("row", row_address())
    )
    source_sizes = dict(
        permuted.groupBy(shiftright("address", POSITION_BITS)).count().collect()
    )
    num_blocks = (
        -(-max(len(source_sizes), get_shuffle_partitions(spark)) // shards) * shards
    )

    # Block b belongs to shard b % shards. The first `remainder` blocks get one extra row.
    base_size, remainder = divmod(sum(source_sizes.values()), num_blocks)
    block_sizes = base_size + (np.arange(num_blocks) < remainder)
    shard = col("block") % shards
    prior_blocks = floor(col("block") / shards)
    first_slot = prior_blocks * base_size + least(
        prior_blocks, ceil((remainder - shard) / shards)
    )

    shuffle_window = Window.partitionBy("block").orderBy(
        xxhash64(lit(seed), "address"), "address"
    )
    slot = first_slot + row_number().over(shuffle_window) - 1
    return (
        permuted.withColumn(
            "block", _target_block(spark, source_sizes, block_sizes, seed)
        )
        .repartitionById(num_blocks, "block")
        .select(
            col("row").withField("shard", shard).withField("slot", slot).alias("row")
        )
        .select("row.*")
    )


def write_shards(df: DataFrame, folder: str, shards: int, seed: int = 0) -> DataFrame:
    """Write `shuffle_into_shards` output as Parquet, one `shard=N` directory per non-empty shard.

    Each file holds consecutive slots in order. Returns an index of each file's `shard`,
    `file_name`, `first_slot` and `n_rows`, which lets a data loader resume from any slot. Fails if
    `folder` already exists. Empty input produces an empty directory and index.
    """
    # The writer sorts by shard, so slot order is only preserved by explicitly sorting on both.
    sorted_df = shuffle_into_shards(df, shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(folder, partitionBy="shard")
    written = df.sparkSession.read.schema("slot long, shard int").parquet(
        escape_glob(folder)
    )
    return written.groupBy("shard", col("_metadata.file_name")).agg(
        F.min("slot").alias("first_slot"), count("*").alias("n_rows")
    )


def _target_block(
    spark: SparkSession,
    source_sizes: dict[int, int],
    block_sizes: np.ndarray,
    seed: int,
) -> Column:
    """Map each `address` to its target block. Tasks sample only the shuffle matrix rows they need."""
    row_sums = np.zeros(max(source_sizes, default=0) + 1, np.int64)
    row_sums[list(source_sizes)] = list(source_sizes.values())
    marginals = spark.sparkContext.broadcast((row_sums, block_sizes))

    @arrow_udf("int")
    def assign_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_block_ends = lru_cache(1)(
            lambda source: np.cumsum(
                sample_shuffle_matrix_row(source, *marginals.value, seed)
            )
        )
        for batch in batches:
            sources, positions = np.divmod(batch.to_numpy(), 1 << POSITION_BITS)
            block_ids = np.empty(len(batch), np.int32)
            for source in np.unique(sources).tolist():
                mask = sources == source
                block_ids[mask] = np.searchsorted(
                    get_block_ends(source), positions[mask], side="right"
                )
            yield pa.array(block_ids)

    return assign_blocks("address")
