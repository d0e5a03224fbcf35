"""An equi-join that keeps partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

# Maximum measured size of a broadcast lookup; fits the prices of four million products.
MAX_LOOKUP_BYTES = 128 * 2**20


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to `lookup`, which has few rows per key.

    `how` is inner, left, semi or anti; `condition` is an additional join predicate. No broadcast is
    forced: Spark broadcasts `lookup` if it is small enough, and otherwise splits the skewed
    partitions of `rows` at runtime.

    AQE can only split a join that has its own shuffle on both sides and whose output partitioning
    is not required downstream. A lookup that was just aggregated by the join key breaks the first
    condition, and grouping the result by that key breaks the second. Also joining on a hash of the
    key leaves the result unchanged, but gives the join a partitioning no other operator shares.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    join_conditions.append(
        _hash_columns(keys) == _hash_columns(list(key_aliases.values()))
    )
    if condition is not None:
        join_conditions.append(condition)
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Eagerly measure a `lookup` of string and numeric columns and broadcast it if small enough.

    Otherwise Spark only learns the size after it has started shuffling the other side of the join.
    """
    if not is_broadcast_enabled(lookup.sparkSession):
        return lookup
    string_cols = [name for name, data_type in lookup.dtypes if data_type == "string"]
    row_bytes = octet_length(concat_ws("", *string_cols)) + 8 * (
        len(lookup.columns) + 1
    )
    total_bytes = lookup.select(F.sum(row_bytes)).first()[0] or 0
    return broadcast(lookup) if total_bytes <= MAX_LOOKUP_BYTES else lookup


def _hash_columns(columns: Sequence[str]) -> Column:
    """Hash the columns as strings so that equal int and bigint keys have the same hash."""
    return F.hash(*[col(name).cast("string") for name in columns])
