"""Point-in-time lookups, change detection and validation for SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions.columns import is_distinct_from
from tillhouse.functions.dates import month_index
from tillhouse.operators.history import END, START
from tillhouse.operators.joins import skew_join


def is_valid_at(as_of: Column) -> Column:
    """Return a predicate that matches the versions valid at `as_of`."""
    return (col(START) <= as_of) & (isnull(END) | (col(END) > as_of))


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    as_of: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Left join each fact to the `columns` of the version valid at its `as_of` timestamp.

    Each version is exploded into one row per month it spans, and the month is part of the join key.
    A fact is therefore compared with one month of its key's versions, however long the history is.
    Open versions extend to the month of the latest change, and later facts are clamped to it.
    """
    last_month = history.select(month_index(F.max(START))).scalar()
    versions = history.withColumn(
        "_until", coalesce(month_index(END), last_month)
    ).select(
        key,
        *columns,
        START,
        END,
        explode(sequence(month_index(START), "_until")).alias("_month"),
    )
    binned_facts = facts.withColumn("_month", least(month_index(as_of), last_month))
    joined = skew_join(
        binned_facts, versions, [key, "_month"], "left", is_valid_at(as_of)
    )
    return joined.select(*facts.columns, *columns)


def with_previous(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the preceding version's attributes as `previous`, dropping each key's first version."""
    window = Window.partitionBy(*keys).orderBy(START)
    previous = lag(struct(*_get_attribute_columns(history, keys))).over(window)
    return history.withColumn("previous", previous).filter(isnotnull("previous"))


def get_field_changes(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per version and changed attribute, with old and new values as strings."""
    fields = [
        struct(
            is_distinct_from(f"previous.{name}", name).alias("_changed"),
            lit(name).alias("column_name"),
            col(f"previous.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in _get_attribute_columns(history, keys)
    ]
    return (
        with_previous(history, keys)
        .select(*keys, col(START).alias("changed_at"), inline(array(*fields)))
        .filter("_changed")
        .drop("_changed")
    )


def flag_timeline_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag each version that violates an SCD Type 2 invariant.

    A version must end where the next one starts: ending earlier is a `gap`, and ending later or
    staying open is an `overlap`. It is `redundant` if the next version has the same attributes,
    and `unfinished` if it is closed but has no successor.
    """
    attributes = struct(*_get_attribute_columns(history, keys))
    end = col(END)
    window = Window.partitionBy(*keys).orderBy(START, asc_nulls_last(END), attributes)
    next_start = lead(START).over(window)
    violations = {
        "gap": end < next_start,
        "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "redundant": equal_null(attributes, lead(attributes).over(window)),
        "unfinished": next_start.isNull() & end.isNotNull(),
    }
    return history.withColumns(violations).fillna(False, list(violations))


def diff_snapshots(
    history: DataFrame, keys: Sequence[str], old_as_of: Column, new_as_of: Column
) -> DataFrame:
    """Return the keys that were added or changed between two points in time.

    `old` and `new` hold the attributes at each timestamp. `changed_columns` lists those that
    differ, and is null for an added key. A change that was reverted in between produces no row.
    """
    columns = _get_attribute_columns(history, keys)
    attributes = struct(*columns)
    was_valid = is_valid_at(old_as_of)
    is_valid = is_valid_at(new_as_of)
    snapshots = (
        history.filter(was_valid | is_valid)
        .groupBy(*keys)
        .agg(
            F.max(when(was_valid, attributes)).alias("old"),
            F.max(when(is_valid, attributes)).alias("new"),
        )
    )
    existed = isnotnull("old")
    changed = [
        when(is_distinct_from(f"old.{name}", f"new.{name}"), name) for name in columns
    ]
    return snapshots.filter(
        isnotnull("new") & is_distinct_from("old", "new")
    ).withColumns(
        {
            "change_type": when(existed, "changed").otherwise("added"),
            "changed_columns": when(existed, concat_ws(",", *changed)),
        }
    )


def _get_attribute_columns(history: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in history.columns if name not in (*keys, START, END)]
