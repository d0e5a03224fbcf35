"""Summarise several tables in one aggregation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, lit

IS_ROW = "_is_row"


def union_and_group_by_name(
    tables: Mapping[str, DataFrame], name_col: str
) -> GroupedData:
    """Union tables with the same columns and group by table name, stored in `name_col`.

    Each group gets a placeholder row of nulls so that empty tables are included. Count `IS_ROW`
    instead of `*` to exclude it.
    """
    tagged_dfs = [
        df.withColumns({name_col: lit(name), IS_ROW: lit(True)})
        for name, df in tables.items()
    ]
    combined = reduce(DataFrame.union, tagged_dfs)
    placeholders = combined.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(tables)))
    )
    return combined.unionByName(
        placeholders.toDF(name_col), allowMissingColumns=True
    ).groupBy(name_col)
