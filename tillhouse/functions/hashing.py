"""Row hashes and aggregate fingerprints for groups of rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, expr, sha2

from tillhouse.functions.columns import quoted

# Delimits attributes in the hash input. Changing it invalidates stored hashes.
FIELD_SEPARATOR = "||"


def record_hash(columns: Iterable[str]) -> Column:
    """Return the SHA-256 hex digest of the columns, cast to string and joined by `FIELD_SEPARATOR`.

    Nulls become empty strings and the separator is not escaped, so different rows can collide.
    This is acceptable for change detection; SCD2 histories compare the actual values.
    """
    values = array(*[col(name).cast("string") for name in columns])
    return sha2(array_join(values, FIELD_SEPARATOR, null_replacement=""), 256)


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Return two independent 64-bit row hashes, cast to decimal so their sums can't overflow."""
    # xxhash64 skips nulls, so without the null flags (a, null) would collide with (null, a).
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, columns))
    return [
        expr(f"CAST(xxhash64({seed}, {hash_args}) AS decimal(28, 0))")
        for seed in (1, 2)
    ]


def content_fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent fingerprint.

    Summing the `row_hashes` allows partial aggregation across tasks. The collision probability for
    two different groups is about 1 in 2^128.
    """
    return array(*map(F.sum, row_hashes(columns)))
