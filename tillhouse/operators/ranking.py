"""Deduplication and top-N selection without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tillhouse.functions.columns import quoted, struct_of
from tillhouse.operators.key_filter import KeyBloomFilter


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], sequence: str, **summaries: Column
) -> DataFrame:
    """Return the row with the highest `sequence` for each key, treating null as a regular key.

    Ties resolve to the greatest row, comparing the other columns left to right with nulls lowest,
    so the result is independent of row order and partitioning. Partial aggregation reduces a hot
    key to one row per task before the shuffle.

    `summaries` are aggregates over all rows of a key. They are added to the selected row and
    replace any columns of the same name, which are then excluded from tie-breaking.
    """
    tiebreak_cols = [
        name for name in rows.columns if name not in (*keys, sequence, *summaries)
    ]
    latest = rows.groupBy(*keys).agg(
        F.max(struct_of([sequence, *tiebreak_cols])).alias("_winner"),
        *[summary.alias(name) for name, summary in summaries.items()],
    )
    columns = dict.fromkeys([*rows.columns, *summaries])
    return latest.selectExpr("*", "_winner.*").selectExpr(*map(quoted, columns))


def resolve_duplicate_keys(
    rows: DataFrame,
    key: Column | str,
    deduplicate: Callable[[DataFrame], DataFrame],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Compute `deduplicate(rows)` efficiently when duplicate keys are rare.

    `deduplicate` must leave rows with a unique key unchanged. Only key digests and potential
    duplicates are shuffled; the other rows are not sorted and keep their order. `rows` is scanned
    three times and must be deterministic. Pass `keys`, a cheaper DataFrame with the same keys, to
    replace one of those scans.
    """
    duplicate_filter = KeyBloomFilter.of_repeated(rows if keys is None else keys, key)
    return deduplicate(duplicate_filter.passing(rows, key)).unionByName(
        duplicate_filter.others(rows, key)
    )


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    count: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the top `count` rows per group, with their rank in the column `place` if given.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    rank_col = place or "_place"
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    top_rows = rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= count
    )
    return top_rows if place else top_rows.drop(rank_col)
