from __future__ import annotations

import random

import pytest

from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    get_final_plan,
    collect_records,
    run_duckdb_query,
    collect_sorted_tuples,
)
from tillhouse.operators.history_repair import prepend_history, repair_history
from tillhouse.operators.temporal import flag_timeline_violations
from tillhouse.plans.legacy import (
    full_history,
    legacy_cutover_check,
    legacy_history_repair,
)
from tillhouse.sql import load_sql

VALID_HISTORY = [("a", 1, 3), ("b", 3, 6), ("c", 6, None)]

# Corruption scenarios for `VALID_HISTORY`, all of which are repairable.
CORRUPTED_HISTORIES = {
    "not at all": VALID_HISTORY,
    "stored twice": [*VALID_HISTORY, VALID_HISTORY[1]],
    "cut in two": [("a", 1, 3), ("b", 3, 4), ("b", 4, 6), ("c", 6, None)],
    "never closed": [("a", 1, None), ("b", 3, None), ("c", 6, None)],
    "closed without a successor": [("a", 1, 3), ("b", 3, 6), ("c", 6, 9)],
    "ended early and late": [("a", 1, 2), ("b", 3, 8), ("c", 6, None)],
    "without length": [*VALID_HISTORY, ("z", 3, 3), ("z", 4, 4)],
    "bounds swapped": [("a", 1, 3), ("b", 6, 3), ("c", 6, None)],
    "without starts": [("a", 1, 3), ("b", None, 6), ("c", None, None), ("z", None, 0)],
    "started together": [*VALID_HISTORY, (None, 3, 6), ("a", 6, None)],
}


def flatten_versions(versions_by_key):
    return [
        (key, *version)
        for key, versions in versions_by_key.items()
        for version in versions
    ]


def history(spark, rows):
    return spark.createDataFrame(
        rows, "id string, value string, start_at int, end_at int"
    )


def test_repairs_all_corruption_types_in_one_shuffle(spark, capsys):
    repaired_df = repair_history(
        history(spark, flatten_versions({**CORRUPTED_HISTORIES, None: VALID_HISTORY})),
        ["id"],
    )
    assert collect_sorted_tuples(repaired_df) == sorted(
        flatten_versions(dict.fromkeys(CORRUPTED_HISTORIES, VALID_HISTORY))
    )
    assert get_final_plan(repaired_df, capsys).count("Exchange") == 1


def test_repair_of_random_versions_is_valid_and_idempotent(spark):
    rng = random.Random(0)
    timestamps = [None, *range(8)]
    rows = [
        (
            str(rng.randrange(200)),
            rng.choice(["a", "b", None]),
            *rng.choices(timestamps, k=2),
        )
        for _ in range(1000)
    ]
    repaired_df = repair_history(history(spark, rows), ["id"])
    violations_df = flag_timeline_violations(repaired_df, ["id"]).filter(
        "gap OR overlap OR redundant OR unfinished"
    )
    assert violations_df.isEmpty()
    assert (
        collect_sorted_tuples(repair_history(repaired_df, ["id"]))
        == collect_sorted_tuples(repaired_df)
        != []
    )
    assert collect_sorted_tuples(
        repair_history(history(spark, rows[::-1]), ["id"])
    ) == collect_sorted_tuples(repaired_df)
    assert repair_history(history(spark, []), ["id"]).isEmpty()


def test_prepend_history_cuts_over_at_first_new_version(spark):
    legacy_versions = dict.fromkeys(
        ["unchanged", "changed", "overlapping", "tied", "gone"], VALID_HISTORY
    )
    new_versions = {
        "unchanged": [("c", 8, 9), ("d", 9, None)],
        "changed": [("d", 8, None)],
        "overlapping": [("d", 2, None)],
        "tied": [("bb", 6, None)],
        "new": [("d", 8, None)],
    }
    expected = {
        "unchanged": [("a", 1, 3), ("b", 3, 6), ("c", 6, 9), ("d", 9, None)],
        "changed": [("a", 1, 3), ("b", 3, 6), ("c", 6, 8), ("d", 8, None)],
        "overlapping": [("a", 1, 2), ("d", 2, None)],
        "tied": [("a", 1, 3), ("b", 3, 6), ("bb", 6, None)],
        "gone": VALID_HISTORY,
        "new": [("d", 8, None)],
    }
    history_dfs = [
        history(spark, flatten_versions(versions))
        for versions in (legacy_versions, new_versions)
    ]
    assert collect_sorted_tuples(prepend_history(*history_dfs, ["id"])) == sorted(
        flatten_versions(expected)
    )


@pytest.mark.parametrize(
    "job", [legacy_history_repair, full_history, legacy_cutover_check]
)
def test_legacy_jobs_match_reference_sql_on_sample_data(spark, job):
    data_dir = get_sample_data_dir("sf0.01")
    expected = run_duckdb_query(load_sql(job.__name__), data_dir)
    assert expected
    assert_same_rows(collect_records(job(spark, data_dir)), expected)
