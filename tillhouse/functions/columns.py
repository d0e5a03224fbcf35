"""Column helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, expr


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def struct_of(names: Iterable[str]) -> Column:
    """Build a struct from the given columns, treating `names` as literal identifiers."""
    return expr(f"struct({', '.join(map(quoted, names))})")


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in types.items())


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, allowing for dots or backticks in file headers."""
    return col(quoted(name))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test null-safe inequality (SQL `IS DISTINCT FROM`). The result is never null."""
    return ~equal_null(left, right)


def round_to_cents(amount: Column | str) -> Column:
    """Round to the nearest cent so floating-point summation order doesn't affect rankings."""
    return F.round(amount, 2)
