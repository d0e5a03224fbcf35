from __future__ import annotations

import random
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tests.support import (
    simulate_interrupted_write,
    list_parquet_files,
    get_final_plan,
    with_transient_task_failures,
    count_parquet_rows,
    collect_sorted_tuples,
)
from tillhouse.operators import key_filter
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.upsert import UpsertTable
from tillhouse.sources import tables
from tillhouse.sources.tables import CorruptTableError, Table

SCHEMA = "id string, value string, at int"


@pytest.fixture
def latest(spark, tmp_path):
    """Return an upsert table partitioned by sequence value in ranges of ten."""
    partition_expr = (col("at") / 10).cast("int")
    return UpsertTable(
        Table(spark, str(tmp_path), "latest"), "id", "at", partition_expr
    )


def test_upsert_applies_corrections_and_ignores_stale_records(spark, latest):
    batches = [
        [("a", "first", 1), ("b", "first", 15), (None, "first", 1)],
        [("a", None, 21), ("c", "new", 22), (None, "second", 23)],
        [("a", "stale", 5), ("b", "first", 15), ("d", "late", 2)],
    ]
    for run in (1, 2, 3, 3, 2):
        latest.upsert_run(spark.createDataFrame(batches[run - 1], SCHEMA), run)
    assert collect_sorted_tuples(latest.table.read()) == [
        (None, "second", 23, 1, 2),
        ("a", None, 21, 1, 2),
        ("b", "first", 15, 1, 1),
        ("c", "new", 22, 2, 2),
        ("d", "late", 2, 3, 3),
    ]


def test_upsert_writes_only_changed_rows_and_superseded_keys(spark, latest):
    existing_rows = [(key, "x", 1) for key in (None, *map(str, range(1000)))]
    latest.rebuild(spark.createDataFrame(existing_rows, SCHEMA))
    rows = [
        ("7", "y", 2),
        (None, "y", 2),
        ("new", "y", 2),
        ("8", "stale", 0),
        ("9", "x", 1),
    ]
    for batch, expected_written in [
        (rows, 3 + 2),
        (rows, 0),
        ([], 0),
        ([(None, "z", 3)], 1 + 1),
    ]:
        files = list_parquet_files(latest.table.path)
        latest.upsert(spark.createDataFrame(batch, SCHEMA))
        assert files <= list_parquet_files(latest.table.path)
        assert (
            count_parquet_rows(list_parquet_files(latest.table.path) - files)
            == expected_written
        )
    assert collect_sorted_tuples(latest.table.read().groupBy("value").count()) == [
        ("x", 999),
        ("y", 2),
        ("z", 1),
    ]


@pytest.mark.parametrize("small", [True, False])
def test_keys_are_broadcast_only_within_threshold(
    spark, configure, monkeypatch, latest, capsys, small
):
    thresholds = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    configure(dict.fromkeys(thresholds, "-1"))
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 10**6 * small)
    latest = replace(latest, max_broadcast_keys=int(small))
    latest.rebuild(
        spark.createDataFrame([("a", "x", 1), ("b", "x", 2), ("c", "x", 11)], SCHEMA)
    )
    batch_df = spark.createDataFrame([("b", "y", 12)], SCHEMA)
    matched_df = latest.rivals(latest.table.read_with_part(), batch_df)
    assert collect_sorted_tuples(matched_df, "id") == [("b",)]
    latest.upsert(batch_df)
    assert collect_sorted_tuples(latest.table.read(), "id", "value") == [
        ("a", "x"),
        ("b", "y"),
        ("c", "x"),
    ]
    for df in (matched_df, latest.table.read()):
        plan = get_final_plan(df, capsys)
        assert (
            ("BroadcastExchange" in plan)
            == small
            != ("Exchange hashpartitioning" in plan)
        )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, latest):
    for batch in ([("a", "x", 1), ("b", "x", 1)], [("b", "y", 11), ("c", "y", 11)]):
        latest.upsert(
            with_transient_task_failures(
                spark.createDataFrame(batch, SCHEMA).coalesce(1)
            )
        )
    assert collect_sorted_tuples(latest.table.read()) == [
        ("a", "x", 1),
        ("b", "y", 11),
        ("c", "y", 11),
    ]


@pytest.mark.parametrize("limit", [0, 1000])
def test_incremental_upserts_match_full_deduplication(spark, latest, limit):
    latest = replace(latest, max_broadcast_keys=limit)
    rng = random.Random(3)
    column_values = (
        ["hot"] * 20 + [*map(str, range(40)), None],
        ["x", "y", None],
        range(0, 40, 7),
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(300)]
    for batch in ([], rows[:100], rows[200:], rows[50:200]):
        latest.upsert(spark.createDataFrame(batch, SCHEMA))
    expected_df = latest_per_key(spark.createDataFrame(rows, SCHEMA), ["id"], "at")
    assert collect_sorted_tuples(latest.table.read()) == collect_sorted_tuples(
        expected_df
    )


def test_upsert_rejects_unpartitioned_or_corrupt_table(spark, latest):
    df = spark.createDataFrame([("a", "x", 1)], SCHEMA)
    latest.table.replace(df)
    with pytest.raises(ValueError, match="not divided into parts"):
        latest.upsert(df)
    simulate_interrupted_write(latest.table)
    with pytest.raises(CorruptTableError):
        latest.upsert(df)


@pytest.mark.parametrize("words", [1, 500])
def test_large_upsert_compares_keys_once(spark, monkeypatch, latest, words):
    def create_batch_df(start_id: int, sequence: int):
        ids = spark.range(start_id, start_id + 1000)
        return ids.selectExpr("string(id) AS id", "'x' AS value", f"{sequence} AS at")

    monkeypatch.setattr(key_filter, "_WORDS", words)
    latest = replace(latest, max_broadcast_keys=0)
    latest.upsert_run(create_batch_df(0, 1), 1)
    files = list_parquet_files(latest.table.path)
    with mock.patch.object(
        key_filter, "_digests", wraps=key_filter._digests
    ) as digests_spy:
        latest.upsert_run(create_batch_df(990, 2), 2)
    assert digests_spy.call_count == 1
    assert (
        count_parquet_rows(list_parquet_files(latest.table.path) - files) == 1000 + 10
    )
    counts = latest.table.read().groupBy("inserted_run", "last_run").count()
    assert collect_sorted_tuples(counts) == [(1, 1, 990), (1, 2, 10), (2, 2, 990)]
