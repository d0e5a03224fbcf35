"""Test that jobs shuffle only rows that have duplicate keys or have changed."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, udf, xxhash64

from tests.support import (
    SimulatedCrash,
    list_parquet_files,
    count_parquet_rows,
    measure_shuffle_bytes,
    crash_after,
    collect_sorted_tuples,
    write_bronze,
    write_landing_files,
)
from tillhouse.analytics.customers import customer_value
from tillhouse.analytics.sales import sales_restatement, sales_rollup
from tillhouse.entities import PRODUCTS, STORES, TRANSACTIONS
from tillhouse.lake import (
    SilverDimension,
    get_latest_transactions_table,
    get_bronze_table,
)
from tillhouse.models.lapse import customer_lapse_prediction
from tillhouse.operators import key_filter
from tillhouse.operators.ranking import latest_per_key, resolve_duplicate_keys
from tillhouse.plans import compaction
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.gate import publish_or_quarantine_sales
from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.medallion import run_medallion
from tillhouse.plans.migration import import_bronze
from tillhouse.plans.reload import reload_rewritten_files
from tillhouse.plans.rollback import roll_back_batch
from tillhouse.plans.sales_merge import merge_sales
from tillhouse.plans.silver import update_silver
from tillhouse.plans.views import Views
from tillhouse.quality.audit import audit_lake
from tillhouse.session import run_concurrently
from tillhouse.sources import scratch, tables
from tillhouse.sources.tables import PARTITION_COLUMN, Table
from tillhouse.streaming.gold import stream_top_region
from tillhouse.streaming.silver import stream_transactions

NUM_SALES = 8000

# One third of the total size of the transaction IDs, which are incompressible.
MAX_SHUFFLE_BYTES = NUM_SALES * 400 // 3


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    """Write synthetic sales with long IDs for days 1 and 2, with 1% corrected on day 3."""
    rng = random.Random(1)
    transaction_ids = [rng.randbytes(200).hex() for _ in range(NUM_SALES)]
    common_fields = ("2026-01-01", "C1", "P1", "S1")
    sales = [
        (1 + index % 2, key, *common_fields, "1", None, "Cash")
        for index, key in enumerate(transaction_ids)
    ]
    sales += [
        (3, key, *common_fields, "2", None, "Cash") for key in transaction_ids[::100]
    ]
    return write_bronze(
        tmp_path_factory.mktemp("export"),
        transactions=sales,
        customers=[(1, "C1")],
        products=[(1, "P1", "Tea", "Food", "Drinks", "2.00")],
        stores=[(1, "S1", "Corner", "Ayr", "North")],
    )


def get_current_dimensions(views: Views) -> list:
    return [views.current(PRODUCTS), views.current(STORES)]


@pytest.mark.parametrize("words", [1, 20, 2_000_000])
def test_deduplication_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "_WORDS", words)
    key = nullif(col("id") % 2700, lit(5)).cast("string")
    df = spark.range(3000).select(key.alias("key"), "id")

    def deduplicate(candidates_df):
        return latest_per_key(candidates_df, ["key"], "id")

    assert collect_sorted_tuples(
        resolve_duplicate_keys(df, "key", deduplicate)
    ) == collect_sorted_tuples(deduplicate(df))


def test_merged_sales_are_written_and_read_without_full_shuffle(
    spark, monkeypatch, lake, export
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    views = Views(spark, export)
    typed_df = views.typed(TRANSACTIONS)
    is_first_batch = col("snapshot_batch") == "day_1"

    def run_merge():
        for run_id, batch_filter in enumerate((is_first_batch, ~is_first_batch), 1):
            merge_sales(
                typed_df.filter(batch_filter),
                *get_current_dimensions(views),
                lake.gold,
                run_id,
            )
        counts_df = (
            Table(spark, lake.gold, "sales")
            .read()
            .groupBy("changed_run", "quantity")
            .count()
        )
        assert collect_sorted_tuples(counts_df) == [
            (1, 1, 3920),
            (2, 1, 4000),
            (2, 2, 80),
        ]

    assert measure_shuffle_bytes(spark, run_merge) < MAX_SHUFFLE_BYTES


def test_history_rebuild_shuffles_input_once(spark, lake, tmp_path):
    rng = random.Random(2)
    stores = [(1 + n % 2, f"S{n // 2}", rng.randbytes(500).hex()) for n in range(2000)]
    typed_df = Views(
        spark, write_bronze(tmp_path, stores=[*stores, (1, "S0", "z")])
    ).typed(STORES)
    history = SilverDimension(spark, lake.silver, STORES).history
    assert measure_shuffle_bytes(spark, lambda: history.rebuild(typed_df)) < 1500 * len(
        stores
    )
    versions_df = history.table.read()
    assert (versions_df.count(), versions_df.filter("store_name = 'z'").count()) == (
        2000,
        1,
    )


@pytest.fixture
def built(spark, lake, export):
    import_bronze(spark, export, lake.root)
    update_silver(spark, lake.bronze, lake.silver)
    refresh_gold(spark, lake.silver, lake.gold)
    return lake


def test_audit_stays_within_shuffle_limit(spark, built):
    def run_audit():
        assert (
            collect_sorted_tuples(audit_lake(spark, built.root), "in_step")
            == [(True,)] * 8
        )

    assert measure_shuffle_bytes(spark, run_audit) < MAX_SHUFFLE_BYTES


def test_compaction_limits_rows_sorted_per_task(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(compaction, "TARGET_FILE_ROWS", 5000)
    table = Table(spark, str(tmp_path), "things")
    table.replace(
        spark.range(40_000).repartition(2).withColumn(PARTITION_COLUMN, lit(1))
    )
    assert compaction.compact(table, ["id"]) == [1]
    row_counts = [count_parquet_rows([file]) for file in list_parquet_files(table.path)]
    assert sum(row_counts) == 40_000 and max(row_counts) < 7500
    assert compaction.compact(table, ["id"]) == []


def test_partitioned_writes_use_concurrent_writers_and_restore_config(
    spark, configure, tmp_path
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure({config_key: "0"})
    get_task_config = udf(lambda: TaskContext.get().getLocalProperty(config_key))
    df = spark.range(1).select(
        get_task_config().alias("writers"), lit(1).alias(PARTITION_COLUMN)
    )
    target_tables = [Table(spark, str(tmp_path), name) for name in "abc"]
    run_concurrently(spark, [partial(table.replace, df) for table in target_tables])
    target_tables[0].replace_parts(df, [1])
    assert [collect_sorted_tuples(table.read()) for table in target_tables] == [
        [("6",)]
    ] * 3
    assert spark.conf.get(config_key) == "0"


@pytest.fixture
def large_lookups(configure):
    """Lower the broadcast thresholds so that no table is broadcast automatically."""
    config_names = ("autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold")
    configure({f"spark.sql.{name}": "1" for name in config_names})


def test_erasure_stays_within_shuffle_limit(spark, built, large_lookups):
    customer_ids_df = spark.createDataFrame([("C1",)], "customer_id string")
    assert (
        measure_shuffle_bytes(
            spark, lambda: erase_customers(spark, built.root, customer_ids_df)
        )
        < MAX_SHUFFLE_BYTES
    )
    assert (
        collect_sorted_tuples(Table(spark, built.gold, "sales").read(), "customer_id")
        == [(None,)] * NUM_SALES
    )


def test_customer_value_stays_within_shuffle_limit(spark, export):
    def run_report():
        assert collect_sorted_tuples(
            customer_value(spark, export), "sale_count", "total_sales"
        ) == [(8000, 16160)]

    assert measure_shuffle_bytes(spark, run_report) < MAX_SHUFFLE_BYTES


def test_large_file_is_split_across_read_tasks(spark, configure, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "ROW_GROUP_BYTES", 100_000)
    configure({"spark.sql.files.maxPartitionBytes": "100000"})
    table = Table(spark, str(tmp_path), "things")
    table.append(
        spark.range(100_000, numPartitions=1).select(xxhash64("id").alias("key"))
    )
    assert table.read().select(spark_partition_id()).distinct().count() > 4


def test_transaction_stream_stays_within_shuffle_limit(spark, lake, export):
    raw_df = Views(spark, export).raw(TRANSACTIONS)

    def run_stream():
        for batch_filter in ("snapshot_batch <> 'day_1'", "snapshot_batch = 'day_1'"):
            get_bronze_table(spark, lake.bronze, TRANSACTIONS.name).append(
                raw_df.filter(batch_filter)
            )
            silver_df = stream_transactions(spark, lake.bronze, lake.silver)
        assert collect_sorted_tuples(silver_df.groupBy("quantity").count()) == [
            (1, 7920),
            (2, 80),
        ]

    assert measure_shuffle_bytes(spark, run_stream) < MAX_SHUFFLE_BYTES


def test_reload_stays_within_shuffle_limit(spark, lake, export, tmp_path):
    import_bronze(spark, export, lake.root)
    files = {
        "lake/landing/day_1/stores.csv": "store_id,store_name,city,region\nS1,Corner,Ayr,West"
    }
    landing_dir = write_landing_files(tmp_path / "landing", files)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: reload_rewritten_files(spark, landing_dir, lake.root)
    )
    assert (
        collect_sorted_tuples(Table(spark, lake.gold, "sales").read(), "region")
        == [("West",)] * NUM_SALES
    )
    assert shuffle_bytes < MAX_SHUFFLE_BYTES


def test_silver_build_stays_within_shuffle_limit(spark, lake, export):
    assert (
        measure_shuffle_bytes(spark, lambda: update_silver(spark, export, lake.silver))
        < MAX_SHUFFLE_BYTES
    )
    assert (
        get_latest_transactions_table(spark, lake.silver).table.read().count()
        == NUM_SALES
    )


def test_large_upsert_stays_within_shuffle_limit(spark, lake, export, large_lookups):
    latest_table = replace(
        get_latest_transactions_table(spark, lake.silver), max_broadcast_keys=0
    )
    typed_df = Views(spark, export).typed(TRANSACTIONS)
    is_first_batch = col("snapshot_batch") == "day_1"
    latest_table.upsert_run(typed_df.filter(is_first_batch), 1)
    assert (
        measure_shuffle_bytes(
            spark, lambda: latest_table.upsert_run(typed_df.filter(~is_first_batch), 2)
        )
        < MAX_SHUFFLE_BYTES
    )
    counts_df = latest_table.table.read().groupBy("inserted_run", "last_run").count()
    assert collect_sorted_tuples(counts_df) == [(1, 1, 3920), (1, 2, 80), (2, 2, 4000)]


def test_restatement_stays_within_shuffle_limit(spark, export):
    def run_report():
        restated_df = sales_restatement(spark, export, date(2026, 1, 3))
        assert (
            collect_sorted_tuples(restated_df, "corrected", "old_net", "new_net")
            == [(True, 2, 4)] * 80
        )

    assert measure_shuffle_bytes(spark, run_report) < MAX_SHUFFLE_BYTES


def test_restarted_run_stays_within_shuffle_limit(spark, lake, export, tmp_path):
    import_bronze(spark, export, lake.root)
    landing_dir = write_landing_files(tmp_path / "landing", {})

    def crash_and_restart():
        with pytest.raises(SimulatedCrash):
            run_medallion(
                spark, landing_dir, lake.root, on_stored=crash_after("bronze")
            )
        run_medallion(spark, landing_dir, lake.root)

    assert measure_shuffle_bytes(spark, crash_and_restart) < MAX_SHUFFLE_BYTES
    assert Table(spark, lake.gold, "sales").read().count() == NUM_SALES


def test_top_region_stream_stays_within_shuffle_limit(spark, lake, export):
    import_bronze(spark, export, lake.root)
    products_df, stores_df = get_current_dimensions(Views(spark, export))

    def run_stream():
        ranking_df = stream_top_region(
            spark, lake.bronze, products_df, stores_df, lake.gold
        )
        assert collect_sorted_tuples(ranking_df) == [(date(2026, 1, 1), "North", 16160)]

    assert measure_shuffle_bytes(spark, run_stream) < MAX_SHUFFLE_BYTES


def test_batch_rollback_stays_within_shuffle_limit(spark, built, large_lookups):
    assert (
        measure_shuffle_bytes(
            spark, lambda: roll_back_batch(spark, built.root, "day_3")
        )
        < MAX_SHUFFLE_BYTES
    )
    silver_df = get_latest_transactions_table(spark, built.silver).table.read()
    assert collect_sorted_tuples(silver_df, "quantity") == [(1,)] * NUM_SALES


def test_lapse_prediction_stays_within_shuffle_limit(spark, export):
    def run_prediction():
        assert collect_sorted_tuples(
            customer_lapse_prediction(spark, export), "customer_id"
        ) == [("C1",)]

    assert measure_shuffle_bytes(spark, run_prediction) < MAX_SHUFFLE_BYTES


def test_rollup_stays_within_shuffle_limit(spark, export):
    def run_report():
        assert (
            collect_sorted_tuples(sales_rollup(spark, export), "sale_count", "units")
            == [(8000, 8080)] * 4
        )

    assert measure_shuffle_bytes(spark, run_report) < MAX_SHUFFLE_BYTES


def test_quality_gate_stays_within_shuffle_limit(spark, built, large_lookups):
    sales_df = Table(spark, built.gold, "sales").read()
    publish_or_quarantine_sales(
        sales_df.withColumn("quantity", nullif("quantity", lit(2))), built.gold
    )

    def run_quality_gate():
        assert (
            collect_sorted_tuples(
                publish_or_quarantine_sales(sales_df, built.gold), "outcome"
            )
            == [("released",)] * 80
        )

    assert measure_shuffle_bytes(spark, run_quality_gate) < MAX_SHUFFLE_BYTES


def test_daily_run_stays_within_shuffle_limit(spark, lake, export, tmp_path):
    import_bronze(spark, export, lake.root)
    landing_dir = write_landing_files(
        tmp_path / "landing", {"day_4/transactions.csv": "transaction_id\nT1"}
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: run_medallion(spark, landing_dir, lake.root)
        )
        < MAX_SHUFFLE_BYTES
    )
    assert Table(spark, lake.gold, "sales").read().count() == NUM_SALES + 1


def test_reload_stays_within_storage_limit(spark, lake, export, tmp_path):
    import_bronze(spark, export, lake.root)
    reload_rewritten_files(
        spark, write_landing_files(tmp_path / "landing", {}), lake.root
    )
    for layer in (lake.silver, lake.gold):
        assert (
            sum(file.stat().st_size for file in list_parquet_files(layer))
            < NUM_SALES * 300
        )
