"""Repair an SCD Type 2 history from another system and merge it with a later history.

Every step is partitioned by key, so the versions are shuffled only once. A task sorts the stored
versions of a key, whose count scales with the number of loads rather than the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    lag,
    when,
)

from tillhouse.functions.columns import is_distinct_from, struct_of
from tillhouse.operators.history import END, START, build_history, has_key_and_sequence

_CUTOVER = "_takeover"


def repair_history(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a history with no gaps, overlaps or duplicates, and one open version per key.

    Starts take precedence over ends: each version ends where the next one starts, and the last is
    left open. Before that, reversed bounds are swapped and a null start is filled with the previous
    end. Versions with a null key, zero duration or a start that is still null are dropped. Ties on
    start resolve to the greatest row, and consecutive identical versions are merged.

    A valid history is returned unchanged.
    """
    is_reversed = col(END) < col(START)
    corrected = versions.dropna(subset=list(keys)).withColumns(
        {
            START: when(is_reversed, col(END)).otherwise(col(START)),
            END: when(is_reversed, col(START)).otherwise(col(END)),
        }
    )
    end_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last(END), asc_nulls_first(START), struct_of(versions.columns).desc()
    )
    filled = corrected.withColumn(START, coalesce(START, lag(END).over(end_window)))
    return build_history(
        filled.filter(is_distinct_from(START, END)), keys, START, exclude=[END]
    )


def prepend_history(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two valid histories that have the same columns.

    For each key, the first version in `later` marks the cutover, from which `earlier` is ignored.
    A version that is unchanged across the cutover keeps its earlier start.
    """
    combined = later.withColumn(_CUTOVER, col(START)).unionByName(
        earlier, allowMissingColumns=True
    )
    is_post_cutover = col(START) >= F.min(_CUTOVER).over(Window.partitionBy(*keys))
    changes = combined.filter(has_key_and_sequence(keys, START)).withColumn(
        START, when(isnull(_CUTOVER) & is_post_cutover, None).otherwise(col(START))
    )
    return build_history(changes, keys, START, exclude=[END, _CUTOVER])
