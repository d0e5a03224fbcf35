from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.support import ingestion_timestamp, collect_sorted_tuples, write_bronze
from tillhouse.entities import STORES
from tillhouse.operators.ranking import latest_per_key, top_per_group
from tillhouse.plans.queries import dedup_by_key_and_hash

SCHEMA = "id string, a string, at int, b int"


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = spark.createDataFrame([("k", "old", 1, 9), ("k", None, 2, None)], SCHEMA)
    assert collect_sorted_tuples(latest_per_key(df, ["id"], "at")) == [
        ("k", None, 2, None)
    ]


@pytest.mark.parametrize("partitions", [1, 4])
def test_ties_are_broken_by_greatest_value_in_column_order(spark, partitions):
    tied_rows = [
        ("k", None, 1, 9),
        ("k", "z", 1, 5),
        ("k", "é", 1, None),
        ("k", "é", 1, 1),
    ]
    df = spark.createDataFrame(tied_rows, SCHEMA).repartition(partitions)
    assert collect_sorted_tuples(latest_per_key(df, ["id"], "at")) == [("k", "é", 1, 1)]


def test_null_keys_are_deduplicated_and_other_keys_match_exactly(spark):
    df = spark.createDataFrame(
        [(key, "x", 1, 1) for key in (None, None, "k", "K", "k ")], SCHEMA
    )
    assert collect_sorted_tuples(latest_per_key(df, ["id"], "at"), "id") == [
        (None,),
        ("K",),
        ("k",),
        ("k ",),
    ]


def test_aggregates_include_all_rows_per_key(spark):
    df = spark.createDataFrame([("k", "old", 1, 3), ("k", "new", 2, 4)], SCHEMA)
    latest_df = latest_per_key(df, ["id"], "at", b=F.sum("b"), first_at=F.min("at"))
    assert collect_sorted_tuples(latest_df) == [("k", "new", 2, 7, 1)]


def test_top_per_group_adds_rank_column(spark):
    group_rows = [("g", "x", timestamp, 0) for timestamp in (1, 2, 3)]
    df = spark.createDataFrame([*group_rows, (None, "y", 1, 0)], SCHEMA)
    top_df = top_per_group(df, ["id"], [desc("at")], count=2, place="place")
    assert collect_sorted_tuples(top_df, "id", "place", "at") == [
        (None, 1, 1),
        ("g", 1, 3),
        ("g", 2, 2),
    ]


def test_dedup_keeps_latest_record_per_key_and_hash(spark, tmp_path):
    store_rows = [(1, "S1", "A"), (2, "S1", "B"), (3, "S1", "A"), (1, "S2", "A")]
    deduplicated_df = dedup_by_key_and_hash(
        spark, write_bronze(tmp_path, stores=store_rows), STORES
    )
    assert collect_sorted_tuples(
        deduplicated_df, "store_id", "store_name", "ingestion_ts"
    ) == [
        ("S1", "A", ingestion_timestamp(3)),
        ("S1", "B", ingestion_timestamp(2)),
        ("S2", "A", ingestion_timestamp(1)),
    ]
