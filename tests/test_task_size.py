"""Test that large inputs increase the task count rather than the task size."""

from __future__ import annotations

import random
import uuid
from collections.abc import Callable

import pytest

from tests.support import collect_sorted_tuples, write_bronze
from tillhouse import task_size
from tillhouse.analytics.customers import customer_value
from tillhouse.analytics.sales import sales_rollup
from tillhouse.models.lapse import customer_lapse_prediction
from tillhouse.plans.silver import describe_silver, update_silver

NUM_SALES = 2000

# The export is 800 kB, so this yields 10 input splits and 40 shuffle partitions.
TASK_BYTES = 80_000
TASK_COUNT_THRESHOLD = 30


@pytest.fixture
def export(tmp_path, configure, monkeypatch) -> str:
    """Write synthetic sales with long IDs and lower the task size to simulate a large input."""
    monkeypatch.setattr(task_size, "TASK_BYTES", TASK_BYTES)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    sales = [
        (
            1,
            rng.randbytes(200).hex(),
            "2026-01-01",
            f"C{n % 2}",
            "P1",
            "S1",
            "1",
            None,
            "Cash",
        )
        for n in range(NUM_SALES)
    ]
    return write_bronze(
        tmp_path / "an export",
        transactions=sales,
        customers=[(1, "C0"), (1, "C1")],
        products=[(1, "P1", "Tea", "Food", "Drinks", "2.00")],
        stores=[(1, "S1", "Corner", "Ayr", "North")],
    )


def measure_max_stage_tasks(spark, job: Callable[[], object]) -> int:
    """Run `job` and return the maximum task count across its stages."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in jobs
        for stage_id in job_info.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def test_customer_value_scales_task_count(spark, export):
    def run_report():
        metrics = collect_sorted_tuples(
            customer_value(spark, export), "sale_count", "total_sales"
        )
        assert metrics == [(1000, 2000)] * 2

    assert measure_max_stage_tasks(spark, run_report) > TASK_COUNT_THRESHOLD


def test_small_tasks_keeps_stricter_settings_and_restores_config(spark, configure):
    split_key = "spark.sql.files.maxPartitionBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    configure({split_key: "1m"})
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), task_size.small_tasks(
        spark, 10 * task_size.TASK_BYTES
    ):
        with task_size.small_tasks(spark, 5 * task_size.TASK_BYTES):
            pass
        assert (spark.conf.get(split_key), spark.conf.get(partitions_key)) == (
            str(2**20),
            "40",
        )
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_update_and_describe_silver_scale_task_count(spark, monkeypatch, lake, export):
    def describe():
        metrics = describe_silver(spark, lake.silver).filter(
            "table_name = 'transactions'"
        )
        assert collect_sorted_tuples(metrics, "row_count", "key_count") == [
            (NUM_SALES, NUM_SALES)
        ]

    assert (
        measure_max_stage_tasks(
            spark, lambda: update_silver(spark, export, lake.silver)
        )
        > TASK_COUNT_THRESHOLD
    )
    # The IDs take half as many bytes in silver as they do in the export.
    monkeypatch.setattr(task_size, "TASK_BYTES", TASK_BYTES // 2)
    assert measure_max_stage_tasks(spark, describe) > TASK_COUNT_THRESHOLD


def test_lapse_prediction_scales_task_count(spark, export):
    def predict():
        predictions = collect_sorted_tuples(
            customer_lapse_prediction(spark, export), "customer_id", "recency_days"
        )
        assert predictions == [("C0", 39), ("C1", 39)]

    assert measure_max_stage_tasks(spark, predict) > TASK_COUNT_THRESHOLD


def test_sales_rollup_scales_task_count(spark, export):
    def run_report():
        metrics = collect_sorted_tuples(
            sales_rollup(spark, export), "sale_count", "customer_count"
        )
        assert metrics == [(NUM_SALES, 2)] * 4

    assert measure_max_stage_tasks(spark, run_report) > TASK_COUNT_THRESHOLD
