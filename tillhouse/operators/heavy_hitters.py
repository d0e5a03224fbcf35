"""Find a column's heavy hitters without shuffling its infrequent values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the non-null values of string `columns` that occur in at least `share` of all rows.

    There are no false negatives, and no value with a frequency below `share / 2` is reported.
    `total_rows` is exact; the error in `estimated_rows` is at most `total_rows * share / 10`.

    Each input partition is reduced to a fixed-size frequent-items sketch, and only the top items of
    each sketch are summed. The error bounds hold per partition, so row order does not affect them.
    """
    top_k = lit(math.ceil(20 / share))
    max_tracked = lit(math.ceil(60 / share))
    top_k_exprs = [
        call_function("approx_top_k", col(c), top_k, max_tracked).alias(c)
        for c in columns
    ]
    return (
        df.withColumn("_partition", spark_partition_id())
        .groupBy("_partition")
        .agg(*top_k_exprs)
        .unpivot([], list(columns), "column_name", "top")
        .select("column_name", inline("top"))
        .filter(isnotnull("item"))
        .groupBy("column_name", col("item").alias("key_value"))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", df.select(count("*")).scalar())
        .filter(col("estimated_rows") >= col("total_rows") * (0.75 * share))
    )
