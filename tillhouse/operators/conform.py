"""Conform bronze's variable set of string columns to the fixed, typed silver schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.entities import SILVER_LINEAGE, Entity
from tillhouse.functions.hashing import record_hash
from tillhouse.functions.parsing import parse, parse_strictly

RECORD_HASH = "record_hash"


class MissingColumnError(ValueError):
    """Raised when a column required by silver is missing from every ingested file."""


def conform(
    raw: DataFrame,
    entity: Entity,
    strict: bool = False,
    lineage: Sequence[str] = SILVER_LINEAGE,
) -> DataFrame:
    """Select the entity and `lineage` columns and cast the attributes. No rows are dropped.

    Unparseable values become null, or fail the job if `strict` is set.
    """
    available_columns = {name.lower() for name in raw.columns}
    missing = [
        name
        for name in (*entity.columns, *lineage)
        if name.lower() not in available_columns
    ]
    if missing:
        raise MissingColumnError(
            f"bronze {entity.name} lack the columns {', '.join(missing)}"
        )

    def cast_column(name: str, data_type: str) -> Column | str:
        if data_type == "string":
            return name
        if strict:
            return parse_strictly(col(name), data_type, f"{entity.name}.{name}").alias(
                name
            )
        return parse(col(name), data_type).alias(name)

    attributes = [
        cast_column(name, data_type) for name, data_type in entity.attributes.items()
    ]
    return raw.select(entity.key, *attributes, *lineage)


def with_record_hash(df: DataFrame, entity: Entity) -> DataFrame:
    """Add a hash of the attribute columns, excluding the key and lineage columns."""
    return df.withColumn(RECORD_HASH, record_hash(entity.attributes))
