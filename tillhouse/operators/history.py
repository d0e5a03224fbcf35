"""SCD Type 2 history: one version per attribute change of a key, valid on `[start_at, end_at)`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from tillhouse.functions.columns import is_distinct_from, quoted, struct_of
from tillhouse.operators.ranking import resolve_duplicate_keys

START = "start_at"
END = "end_at"

_STATE = "_state"
_SLICE = "_slice"
_FIRST = "_first"


def has_key_and_sequence(keys: Sequence[str], sequence: str) -> Column:
    """Return a predicate that checks that the key and sequence columns are all non-null."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in (*keys, sequence))
    )


def build_history(
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    exclude: Sequence[str] = (),
    slice_by: Column | None = None,
    few_ties: bool = False,
) -> DataFrame:
    """Build versions from a change log, tracking all columns except keys, sequence and `exclude`.

    In sequence order, a key's first row opens a version, as does each row that differs from the
    previous one under null-safe comparison. The last version stays open, with a null end. Ties on
    key and sequence resolve to the greatest row. Rows with a null key or sequence are dropped.

    Ties are deduplicated before the shuffle, so a task sorts at most one row per key and sequence
    value. If the sequence is a load time, that is one row per file. If a key can have an unbounded
    number of sequence values, as in an event log, pass `slice_by`: a non-decreasing expression of
    the sequence column, such as truncation to the minute. Each slice of a key is then versioned
    independently, and only the first and last versions of each slice are merged in a single task.

    With `few_ties`, rows without a tie are shuffled once instead of twice, but scanned three times.
    """
    attributes = [
        name for name in changes.columns if name not in (*keys, sequence, *exclude)
    ]

    def resolve_ties(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, sequence).agg(F.max(_STATE).alias(_STATE))

    valid_changes = changes.filter(has_key_and_sequence(keys, sequence))
    df = valid_changes.select(*keys, sequence, struct_of(attributes).alias(_STATE))
    states = (
        resolve_duplicate_keys(df, struct(*keys, sequence), resolve_ties)
        if few_ties
        else resolve_ties(df)
    )
    if slice_by is None:
        versions = _build_group_versions(
            states.withColumnRenamed(sequence, START), keys
        )
    else:
        sliced = states.withColumn(_SLICE, slice_by).withColumnRenamed(sequence, START)
        versions = _merge_slices(_build_group_versions(sliced, [*keys, _SLICE]), keys)
    return versions.select(*keys, f"{_STATE}.*", START, END)


def _build_group_versions(states: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop consecutive duplicate states and end each version at the start of the next."""
    window = Window.partitionBy(*group_cols).orderBy(START)
    return (
        states.withColumn("_previous", lag(_STATE).over(window))
        .filter(is_distinct_from(_STATE, "_previous"))
        .withColumns({_FIRST: isnull("_previous"), END: lead(START).over(window)})
    )


def _merge_slices(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Close each slice's last version and merge unchanged versions across slice boundaries."""
    is_last_in_slice = isnull(END)
    inner_slice = when(~col(_FIRST) & ~is_last_in_slice, col(_SLICE))
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(START)
    matches_previous = col(_FIRST) & equal_null(
        lag(_STATE).over(boundary_window), _STATE
    )
    matches_next = is_last_in_slice & equal_null(
        lead(_STATE).over(boundary_window), _STATE
    )
    fragments = versions.withColumn("_inner_slice", inner_slice).withColumns(
        {
            "_opened_at": when(~matches_previous, col(START)),
            "_runs_on": matches_next,
            END: coalesce(END, lead(START).over(boundary_window)),
        }
    )
    # A version's last fragment has the correct end; forward-fill its start from the first fragment.
    running_window = boundary_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return fragments.withColumn(START, F.max("_opened_at").over(running_window)).filter(
        ~col("_runs_on")
    )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter(isnull(END))
