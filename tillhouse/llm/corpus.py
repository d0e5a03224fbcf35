"""Shared helpers for corpus operators: row keys, text chunking, and running Arrow kernels."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tillhouse.llm.kernels.arrays import slice_batches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["row_id", "row_check"]

# A row address stores the position within the partition in these low bits, and the partition id
# in the high bits.
POSITION_BITS = 33


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_key(id_col: str = "doc_id", *extra_cols: str) -> list[Column]:
    """Return the non-null `ROW_KEY` columns, used to join results back to their source rows.

    A hash of the text distinguishes rows with duplicate or null ids. Rows that share a key are
    therefore duplicates of the same document.
    """
    return [
        coalesce(F.col(id_col).cast("long"), lit(-1)).alias("row_id"),
        xxhash64(id_col, *extra_cols, text_or_empty()).alias("row_check"),
    ]


def row_address() -> Column:
    """Return a unique id per row. It depends on partitioning, so materialise it before use."""
    return monotonically_increasing_id().alias("address")


def row_struct() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `ROW_KEY` is in `keys`, keeping the first input row per key."""
    grouped = docs.select(*row_key(), row_struct(), row_address()).groupBy(ROW_KEY)
    deduplicated_df = grouped.agg(min_by("row", "address").alias("row"))
    return deduplicated_df.join(keys, ROW_KEY, "left_semi").select("row.*")


def evaluate_once(data: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return `func(data)`, evaluating the binary column once however often `func` slices it.

    Otherwise Spark copies the whole value for each slice, which is quadratic in the text length.
    """
    return transform(array(data), lambda value: func(value))[0]


def overlapping_chunks(data: Column, step: int, overlap: int) -> Column:
    """Split binary `data` into an array of chunks, `step` bytes apart, sharing `overlap` bytes."""
    starts = sequence(lit(1), greatest(octet_length(data) - overlap, lit(1)), lit(step))
    return evaluate_once(
        data,
        lambda value: transform(
            starts, lambda pos: substring(value, pos, step + overlap)
        ),
    )


def between(
    starts: Column, ends: Column, size: Column, slice_fn: Callable[..., Column]
) -> Column:
    """Apply `slice_fn(position, length)` to each gap around the sorted spans in `size` items.

    Spans are 0-based and end-exclusive; positions are 1-based, as in `slice` and `substring`.
    """
    return zip_with(
        array_prepend(ends, 0),
        array_append(starts, size),
        lambda start, end: slice_fn(start + 1, end - start),
    )


def map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    input_cols: Sequence[Column],
    kernel: Callable[..., Sequence],
    output_schema: str,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply `kernel` to `input_cols` and return `passthrough_cols` followed by its outputs.

    The kernel receives Arrow arrays, sliced so that the last array holds about `slice_bytes` or a
    single value. It must return one value per row for each column in `output_schema`. No shuffle
    is required.
    """
    df = df.select(
        *passthrough_cols,
        *[col.alias(f"_input_{i}") for i, col in enumerate(input_cols)],
    )
    num_passthrough = len(df.columns) - len(input_cols)
    schema = StructType(
        [*df.schema.fields[:num_passthrough], *StructType.fromDDL(output_schema)]
    )
    names = schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(
                [
                    *batch.columns[:num_passthrough],
                    *kernel(*batch.columns[num_passthrough:]),
                ],
                names,
            )

    return df.mapInArrow(apply_kernel, schema)
