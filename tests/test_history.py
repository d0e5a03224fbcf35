from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from tests.support import (
    assert_same_rows,
    list_parquet_files,
    with_task_failures,
    collect_records,
    collect_sorted_tuples,
)
from tillhouse.functions.dates import minute_index
from tillhouse.operators.history import build_history, get_current_versions
from tillhouse.operators.stored_history import StoredHistory
from tillhouse.operators.temporal import join_as_of
from tillhouse.sources.tables import Table

CHANGE_SCHEMA = pa.schema({"id": pa.int32(), "at": pa.int32(), "value": pa.string()})


def create_change_log(spark, changes):
    rows = [dict(zip(CHANGE_SCHEMA.names, change)) for change in changes]
    return spark.createDataFrame(pa.Table.from_pylist(rows, CHANGE_SCHEMA))


def build_expected_history(changes):
    """Build the expected SCD2 history by replaying the changes in order."""
    values_by_key_and_time = {}
    for key, change_time, value in changes:
        if key is not None and change_time is not None:
            values_by_key_and_time.setdefault((key, change_time), []).append(value)
    versions = []
    for (key, change_time), values in sorted(values_by_key_and_time.items()):
        value = max(values, key=lambda v: (v is not None, v or ""))
        if versions and versions[-1]["id"] == key:
            if versions[-1]["value"] == value:
                continue
            versions[-1]["end_at"] = change_time
        versions.append(
            {"id": key, "value": value, "start_at": change_time, "end_at": None}
        )
    return versions


def random_changes(seed, count, keys, times):
    """Generate skewed random changes, with about a third on a single hot key."""
    rng = random.Random(seed)
    ids = [0] * (keys // 2) + [*range(keys), None]
    column_domains = (ids, [*range(times), None], ["a", "a", "a", "b", "", None])
    return [tuple(map(rng.choice, column_domains)) for _ in range(count)]


def test_creates_new_version_only_on_change(spark):
    changes = [(1, 1, None), (1, 2, "A"), (1, 3, "A"), (1, 4, "B"), (1, 5, "A")]
    changes_df = create_change_log(
        spark, [*changes, (2, 1, "A"), (2, 2, None)]
    ).withColumn("file", col("at"))
    history_df = build_history(changes_df, ["id"], "at", exclude=["file"])
    assert collect_sorted_tuples(history_df, "id", "start_at", "end_at", "value") == [
        (1, 1, 2, None),
        (1, 2, 4, "A"),
        (1, 4, 5, "B"),
        (1, 5, None, "A"),
        (2, 1, 2, "A"),
        (2, 2, None, None),
    ]
    assert collect_sorted_tuples(get_current_versions(history_df)) == [
        (1, "A", 5, None),
        (2, None, 2, None),
    ]


def test_supports_composite_keys(spark):
    changes_df = create_change_log(spark, [(1, 1, "x"), (1, 2, "y"), (1, 3, "x")])
    history_df = build_history(
        changes_df.withColumn("price", col("at")), ["id", "value"], "at"
    )
    assert collect_sorted_tuples(history_df) == [
        (1, "x", 1, 1, 3),
        (1, "x", 3, 3, None),
        (1, "y", 2, 2, None),
    ]


@pytest.mark.parametrize("slice_width", [None, 1, 3, 10, 1000])
def test_time_slicing_does_not_change_history(spark, slice_width):
    changes = random_changes(seed=1, count=3000, keys=60, times=150)
    slice_by = floor(col("at") / slice_width) if slice_width else None
    history_df = build_history(
        create_change_log(spark, changes), ["id"], "at", slice_by=slice_by
    )
    assert_same_rows(collect_records(history_df), build_expected_history(changes))


def test_minute_index_is_monotonic_across_dst_transition(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Amsterdam"})
    timestamps = [
        datetime(2026, 3, 29, 1) + timedelta(minutes=minute) for minute in range(180)
    ]
    df = spark.createDataFrame(zip(timestamps), "at timestamp_ntz")
    indices = [
        index
        for _, index in collect_sorted_tuples(df.select("at", minute_index(col("at"))))
    ]
    assert indices == list(range(indices[0], indices[0] + 180))


def merge_all(spark, base_dir, batches):
    history = StoredHistory(Table(spark, str(base_dir), "history"), ["id"], "at")
    prior_changes = []
    for batch in batches:
        history.merge(
            create_change_log(spark, batch), create_change_log(spark, prior_changes)
        )
        prior_changes += batch
        assert_same_rows(
            collect_records(history.table.read()), build_expected_history(prior_changes)
        )
    return history


def test_late_arriving_row_splits_collapsed_version(spark, tmp_path):
    history = merge_all(spark, tmp_path, [[(1, 1, "A"), (1, 3, "A")], [(1, 2, "B")]])
    assert collect_sorted_tuples(history.table.read(), "start_at", "value") == [
        (1, "A"),
        (2, "B"),
        (3, "A"),
    ]


def test_late_row_with_tied_timestamp_can_remove_all_closed_versions(spark, tmp_path):
    history = merge_all(spark, tmp_path, [[(1, 1, "A"), (1, 2, "B")], [(1, 1, "B")]])
    assert collect_sorted_tuples(history.table.read()) == [(1, "B", 1, None)]


def test_replayed_batch_does_not_rewrite_files(spark, tmp_path):
    batch_1 = [(1, 1, "A"), (1, 2, "B")]
    batch_2 = [(1, 3, "C"), (2, 3, None)]
    history = merge_all(spark, tmp_path, [batch_1, batch_2])
    files = list_parquet_files(history.table.path)
    history.merge(
        create_change_log(spark, batch_2), create_change_log(spark, batch_1 + batch_2)
    )
    assert list_parquet_files(history.table.path) == files
    history.merge(
        create_change_log(spark, [*batch_1, (1, 4, "D")]),
        create_change_log(spark, batch_1 + batch_2),
    )
    assert_same_rows(
        collect_records(history.table.read()),
        build_expected_history([*batch_1, *batch_2, (1, 4, "D")]),
    )


def test_in_order_batch_does_not_rewrite_closed_versions_or_read_prior_changes(
    spark, tmp_path
):
    prior_changes = [(1, 1, "A"), (1, 2, "B"), (2, 1, "A")]
    history = merge_all(spark, tmp_path, [prior_changes])
    closed_files = list_parquet_files(f"{history.table.path}/table_part=1")
    history.merge(
        create_change_log(spark, [(1, 3, "C")]),
        with_task_failures(create_change_log(spark, prior_changes)),
    )
    assert closed_files and closed_files <= list_parquet_files(history.table.path)


def test_merge_can_be_retried_after_missed_checkpoint(spark, tmp_path):
    batch_1 = [(1, 1, "A")]
    batch_2 = [(1, 2, "B"), (1, 3, "C"), (1, 4, "C")]
    batch_3 = [(1, 5, "A")]
    history = merge_all(spark, tmp_path, [batch_1, batch_2])
    history.merge(
        create_change_log(spark, batch_2 + batch_3),
        earlier=create_change_log(spark, batch_1),
    )
    assert_same_rows(
        collect_records(history.table.read()),
        build_expected_history(batch_1 + batch_2 + batch_3),
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 1000), order=st.permutations(range(3)))
def test_incremental_merges_in_any_order_match_full_build(
    spark, tmp_path_factory, seed, order
):
    changes = random_changes(seed, count=400, keys=40, times=12)
    batches = [
        [c for c in changes[:350] if (c[1] or 0) // 4 == period] for period in order
    ]
    merge_all(spark, tmp_path_factory.mktemp("history"), [[], *batches, changes[350:]])


def test_as_of_join_uses_inclusive_start_and_exclusive_end(spark):
    start_ts = datetime(2025, 11, 30, 12)
    change_ts = datetime(2026, 2, 1)
    changes = [(1, start_ts, 10), (1, change_ts, 20)]
    schema = "id bigint, at timestamp_ntz, price int"
    history_df = build_history(spark.createDataFrame(changes, schema), ["id"], "at")
    epsilon = timedelta(microseconds=1)
    expected = [
        (None, start_ts, None),
        (1, None, None),
        (1, start_ts - epsilon, None),
        (1, start_ts, 10),
        (1, change_ts - epsilon, 10),
        (1, change_ts, 20),
        (1, datetime(2090, 1, 1), 20),
        (2, start_ts, None),
    ]
    facts_df = spark.createDataFrame(
        [row[:2] for row in expected], "id int, sold timestamp_ntz"
    )
    assert (
        collect_sorted_tuples(
            join_as_of(facts_df, history_df, "id", col("sold"), ["price"])
        )
        == expected
    )
