"""Check that every job expressible in plain SQL returns the same rows as its reference query."""

from __future__ import annotations

import pytest
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    collect_records,
    run_duckdb_query,
)
from tillhouse.lake import Lake
from tillhouse.plans.events import event_type_history
from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.migration import import_bronze
from tillhouse.plans.silver import update_silver
from tillhouse.quality.keys import legacy_history_integrity
from tillhouse.sql import load_sql


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def assert_job_matches_sql(spark, job, data_dir, bronze_dir=None):
    expected = run_duckdb_query(load_sql(job.__name__), bronze_dir or data_dir)
    assert_same_rows(collect_records(job(spark, data_dir)), expected)


@pytest.fixture(scope="module")
def odd_lake(spark, odd_bronze, tmp_path_factory) -> str:
    lake = Lake(str(tmp_path_factory.mktemp("lake")))
    import_bronze(spark, odd_bronze, lake.root)
    update_silver(spark, lake.bronze, lake.silver)
    refresh_gold(spark, lake.silver, lake.gold)
    return lake.root


def test_event_type_history(spark):
    assert_job_matches_sql(spark, event_type_history, get_sample_data_dir("sf0.01"))


def test_legacy_history_integrity(spark):
    assert_job_matches_sql(
        spark, legacy_history_integrity, get_sample_data_dir("sf0.01")
    )
