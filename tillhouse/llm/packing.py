"""Pack tokenised documents into training sequences with little padding and few document splits."""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    shiftright,
    sort_array,
    substring,
    transform,
)

from tillhouse.llm.corpus import POSITION_BITS, row_address, evaluate_once, row_struct
from tillhouse.llm.kernels.byte_pairs import ID_BYTES
from tillhouse.llm.pack_plan import PackingPattern, plan_patterns
from tillhouse.llm.steps import stored

_BROADCAST_SHIFTS = 1_000_000
_PLACEMENT_COLUMNS = (
    "place_length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append `end_id` to each row's `token_ids` and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `token_ids`. Only a document's
    first piece can be shorter than `capacity`. A document with null or empty `token_ids` produces
    one piece containing only `end_id`.
    """
    token_ids = concat(coalesce("token_ids", lit(b"")), lit(struct.pack("<I", end_id)))
    n_tokens = (octet_length("ids") / ID_BYTES).cast("int")
    end_offsets = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))

    def build_piece(doc_tokens: Column, end: Column, index: Column) -> Column:
        start = greatest(end - capacity, lit(0))
        return F.struct(
            index.alias("piece"),
            start.cast("long").alias("start"),
            (end - start).cast("long").alias("length"),
            substring(doc_tokens, start * ID_BYTES + 1, (end - start) * ID_BYTES).alias(
                "token_ids"
            ),
        )

    pieces = evaluate_once(
        "ids",
        lambda doc_tokens: transform(end_offsets, partial(build_piece, doc_tokens)),
    )
    return encoded.select("doc_id", token_ids.alias("ids")).select(
        "doc_id", inline(pieces)
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` by `length`, with no gaps between pieces.

    Patterns of up to three lengths that fill a sequence are fitted to the length histogram, and
    pieces left over after rounding are packed by best fit. Only the histogram is collected to the
    driver, and the plan is broadcast; `capacity` bounds the size of both. The n-th piece of a given
    length takes the n-th slot for that length, so ties are broken by input order.

    All columns are preserved, except that any existing `sequence_id` or `offset` is overwritten.
    Packing uses only `length`, so duplicate rows and nulls in other columns get no special
    handling. A null or out-of-range length raises `ValueError`. Empty input returns an empty result.
    """
    rows = pieces.select(row_struct(), "length").sortWithinPartitions("length")
    rows = stored(rows.select("*", row_address()))
    rows = rows.withColumn("source", shiftright("address", POSITION_BITS))
    histogram = dict(rows.groupBy("length").count().collect())
    placements = pieces.sparkSession.createDataFrame(
        _build_placements(plan_patterns(histogram, capacity))
    )

    rank = col("rank")
    join_conditions = [
        col("length") == col("place_length"),
        rank >= col("first_rank"),
        rank < col("end_rank"),
    ]
    packed_row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div times")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % times * length")
        )
    )
    return (
        _rank_within_length(rows)
        .join(broadcast(placements), join_conditions)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with `doc_ids`, `lengths`, `n_tokens` and `token_ids`."""
    pieces = sort_array(
        collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            "n_tokens",
            token_ids.alias("token_ids"),
        )
    )


def _rank_within_length(rows: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length, without shuffling a length to one partition.

    Rows of the same length have consecutive addresses within a source partition, so one offset per
    (source, length) converts addresses to ranks. If there are too many offsets to broadcast, having
    `source` in the join key avoids skew even for the most common length.
    """
    runs = rows.groupBy("length", "source").agg(
        F.count("*").alias("size"), F.min("address").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("length").orderBy("source")
    ) - col("size")
    rank_offsets = stored(
        runs.select("length", "source", (preceding_count - col("first")).alias("shift"))
    )
    if rank_offsets.count() <= _BROADCAST_SHIFTS:
        rank_offsets = broadcast(rank_offsets)
    return rows.join(rank_offsets, ["length", "source"]).withColumn(
        "rank", expr("address + shift")
    )


def _build_placements(plan: Sequence[PackingPattern]) -> pa.Table:
    """Return the rank range, first sequence and first offset for each length in each pattern."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pattern in plan:
        offset = 0
        for length, count in pattern.pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += count * pattern.repeats
            placements.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += count * length
        sequence_id += pattern.repeats
    schema = pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    return pa.Table.from_pylist(
        [dict(zip(_PLACEMENT_COLUMNS, row)) for row in placements], schema
    )
