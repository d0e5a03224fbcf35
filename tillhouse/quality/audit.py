"""Validate incrementally maintained tables against the result of a full rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, equal_null, lit, when

from tillhouse.entities import DIMENSIONS, SILVER_LINEAGE, TRANSACTIONS
from tillhouse.functions.hashing import row_hashes
from tillhouse.lake import Lake, SilverDimension
from tillhouse.operators.summaries import union_and_group_by_name
from tillhouse.plans.views import StoredViews, Views


def audit_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Compare the seven silver tables and the sales table with rows recomputed from bronze.

    If `in_step` is false, the table lags behind bronze, has been edited or has lost files. If an
    incremental run doesn't fix it, a full refresh will. Each side is aggregated to sums of row
    hashes, so nothing is written and no stored row is shuffled or joined.
    """
    layers = Lake(lake)
    stored = StoredViews(spark, layers)
    expected = Views(spark, layers.bronze)
    columns = (*TRANSACTIONS.attributes, *SILVER_LINEAGE)
    tables = {
        "transactions": _hash_rows(
            stored.transactions(*columns), expected.transactions(*columns)
        ),
        "sales": _hash_rows(stored.sales(), expected.sales()),
    }
    for dimension in DIMENSIONS:
        source, history = SilverDimension(spark, layers.silver, dimension).tables
        tables[source.name] = _hash_rows(source.read(), expected.typed(dimension))
        tables[history.name] = _hash_rows(history.read(), expected.history(dimension))

    is_stored = col("is_stored")

    def checksums_match(name: str) -> Column:
        return equal_null(
            *[F.sum(when(side, col(name))) for side in (is_stored, ~is_stored)]
        )

    return union_and_group_by_name(tables, "table_name").agg(
        count_if(is_stored).alias("stored_rows"),
        count_if(~is_stored).alias("expected_rows"),
        (checksums_match("first_hash") & checksums_match("second_hash")).alias(
            "in_step"
        ),
    )


def _hash_rows(stored: DataFrame, expected: DataFrame) -> DataFrame:
    hashes = row_hashes(expected.columns)
    combined = stored.select(lit(True), *hashes).union(
        expected.select(lit(False), *hashes)
    )
    return combined.toDF("is_stored", "first_hash", "second_hash")
