"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when

from tests.support import get_sample_data_dir, get_final_plan
from tillhouse.analytics.sales import sales_point_in_time, sales_rollup
from tillhouse.functions.dates import minute_index
from tillhouse.operators.history import build_history
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import latest_per_key, top_per_group
from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.migration import import_bronze
from tillhouse.plans.queries import daily_region_sales
from tillhouse.plans.silver import update_silver
from tillhouse.plans.views import open_views
from tillhouse.quality.deliveries import late_arrival_profile, redelivery_audit

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows in every partition have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=8).select(
        key.alias("key"), col("id").alias("at")
    )


@pytest.fixture
def no_broadcasts(configure):
    """Simulate large tables by disabling automatic broadcasts and scaling down AQE thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        }
    )


def count_shuffles(plan: str) -> int:
    return plan.count("+- Exchange ")


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    skewed, no_broadcasts, capsys
):
    lookup_df = skewed.groupBy("key").agg(F.max("at").alias("last"))
    totals_df = (
        skew_join(skewed, lookup_df, ["key"], "left").groupBy("key").agg(F.sum("last"))
    )
    assert "skew=true" in get_final_plan(totals_df, capsys)


def test_deduplication_partially_aggregates_before_single_shuffle(skewed, capsys):
    plan = get_final_plan(latest_per_key(skewed, ["key"], "at"), capsys)
    assert count_shuffles(plan) == 1 and "partial_max" in plan.partition("Exchange")[2]


def test_top_per_group_applies_limit_before_shuffle(skewed, capsys):
    plan = get_final_plan(top_per_group(skewed, ["key"], [desc("at")], count=3), capsys)
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition("Exchange")[2])


def test_build_history_distributes_hot_key_across_tasks(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    event_time = expr("TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(0, 0, 0, at / 10)")
    events_df = skewed.select("key", event_time.alias("time"), col("at").alias("state"))
    history_df = build_history(
        events_df, ["key"], "time", slice_by=minute_index(col("time"))
    )
    partition_counts_df = history_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.select(F.max("count")).first()[0] < NUM_ROWS / 5


@pytest.mark.parametrize(
    "job", [daily_region_sales, sales_point_in_time, sales_rollup, redelivery_audit]
)
def test_plan_has_no_python_udfs_cartesian_joins_or_broadcasts(
    spark, no_broadcasts, capsys, job
):
    plan = get_final_plan(job(spark, get_sample_data_dir("sf0.001")), capsys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|BroadcastExchange", plan)


def test_scan_prunes_columns_and_pushes_down_filter(spark, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        late_arrival_profile(spark, get_sample_data_dir("sf0.001")), capsys
    )
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "transaction_id",
        "sale_date",
        "ingestion_ts",
    ]
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan


def test_lake_views_skip_deduplication(spark, lake, odd_bronze, capsys):
    import_bronze(spark, odd_bronze, lake.root)
    update_silver(spark, lake.bronze, lake.silver)
    refresh_gold(spark, lake.silver, lake.gold)
    views = open_views(spark, lake.root)
    for df in (
        views.sales(),
        views.priced("category"),
        views.transactions("sale_date"),
    ):
        assert count_shuffles(get_final_plan(df, capsys)) == 0
