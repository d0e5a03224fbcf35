from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from tests.lakes import append_to_bronze, export_dirty_subset
from tests.support import (
    assert_same_rows,
    simulate_interrupted_write,
    list_parquet_files,
    collect_records,
    run_duckdb_query,
    collect_sorted_tuples,
    write_bronze,
    write_landing_files,
)
from tillhouse.entities import CUSTOMERS, INGESTION_TS, PRODUCTS, STORES, TRANSACTIONS
from tillhouse.lake import StreamedLakeError
from tillhouse.plans.marts import price_sales
from tillhouse.plans.rollback import roll_back_batch
from tillhouse.plans.views import Views
from tillhouse.quality.lineage import loaded_files
from tillhouse.sources.tables import Table
from tillhouse.sql import load_sql
from tillhouse.streaming.gold import stream_sales_feed, stream_top_region
from tillhouse.streaming.landing import stream_landing
from tillhouse.streaming.silver import stream_history, stream_transactions


def delete_last_commit(folder):
    """Delete the last checkpoint commit to simulate a pre-commit crash and force a batch replay."""
    [commits_dir] = Path(folder, "_checkpoints").glob("*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


def run_with_restarts(spark, lake, entity, run_stream, folder):
    """Stream the dirty rows in three arbitrary batches, restarting and replaying the second."""
    exports = [
        export_dirty_subset(lake, lambda _, row_number: row_number % 3 == batch)
        for batch in range(3)
    ]
    for export in exports[:2]:
        append_to_bronze(spark, lake, export, entity)
    run_stream(files_per_batch=1)
    delete_last_commit(folder)
    append_to_bronze(spark, lake, exports[2], entity)
    return collect_records(run_stream())


def get_current_dimensions(spark, bronze_path):
    return Views(spark, bronze_path).current(PRODUCTS), Views(
        spark, bronze_path
    ).current(STORES)


def test_streamed_transactions_match_batch_result(spark, lake, odd_bronze):
    run_stream = partial(stream_transactions, spark, lake.bronze, lake.silver)
    expected = run_duckdb_query(load_sql("dedup_transactions"), odd_bronze)
    assert_same_rows(
        run_with_restarts(spark, lake, TRANSACTIONS, run_stream, lake.silver), expected
    )
    simulate_interrupted_write(Table(spark, lake.silver, "transactions"))
    assert_same_rows(collect_records(run_stream()), expected)


def test_streamed_history_matches_batch_result(spark, lake, odd_bronze):
    run_stream = partial(stream_history, spark, lake.bronze, lake.silver, CUSTOMERS)
    expected = run_duckdb_query(load_sql("customers_scd2"), odd_bronze)
    assert_same_rows(
        run_with_restarts(spark, lake, CUSTOMERS, run_stream, lake.silver), expected
    )
    simulate_interrupted_write(Table(spark, lake.silver, "customers_scd2"))
    delete_last_commit(lake.silver)
    assert_same_rows(collect_records(run_stream()), expected)


def test_sales_feed_writes_each_record_exactly_once(spark, lake, odd_bronze):
    products, stores = get_current_dimensions(spark, odd_bronze)
    run_stream = partial(
        stream_sales_feed, spark, lake.bronze, products, stores, lake.gold
    )
    transactions = Views(spark, odd_bronze).typed(TRANSACTIONS)
    expected = collect_records(
        price_sales(transactions, products, stores, INGESTION_TS)
    )
    assert_same_rows(
        run_with_restarts(spark, lake, TRANSACTIONS, run_stream, lake.gold), expected
    )


def test_sale_date_correction_retracts_amount_from_original_date(spark, tmp_path, lake):
    product = (1, "P1", "", "", "", "5")
    store = (1, "S1", "", "", "West")
    dimensions_export = write_bronze(
        tmp_path / "known", products=[product], stores=[store]
    )
    for day, sale_date in [(1, "2026-01-01"), (90, "2026-01-02")]:
        sale = (day, "T1", sale_date, "C1", "P1", "S1", "2")
        export = write_bronze(tmp_path / sale_date, transactions=[sale])
        append_to_bronze(spark, lake, export, TRANSACTIONS)
        ranking = stream_top_region(
            spark,
            lake.bronze,
            *get_current_dimensions(spark, dimensions_export),
            lake.gold,
        )
        assert [(str(day), *rest) for day, *rest in collect_sorted_tuples(ranking)] == [
            (sale_date, "West", 10.0)
        ]


def test_each_trigger_loads_new_landing_files_once(spark, tmp_path, lake):
    def trigger(files, arrival_time, sweep=False):
        landing = write_landing_files(tmp_path / "drop zone", files, arrival_time)
        stream_landing(spark, landing, lake.root, sweep=sweep)
        return dict(
            collect_sorted_tuples(
                loaded_files(spark, lake.bronze), "source_file_path", "row_count"
            )
        )

    # The file contents are synthetic.
    first_files = {
        "day_2/deep/stores 100%.csv": "a\n1\n2",
        "stores.gz": "junk",
        "stores_later.csv": "a",
    }
    assert trigger({}, 0) == {}
    assert trigger(first_files, 0) == {"day_2/deep/stores 100%.csv": 2}

    delete_last_commit(lake.bronze)
    assert trigger({}, 0) == {"day_2/deep/stores 100%.csv": 2}
    second_files = dict.fromkeys(
        ["day_1/products.csv", "_stores.csv", "stores_later.csv"], "b,a\n1,2"
    )
    expected = {"day_2/deep/stores 100%.csv": 2, **dict.fromkeys(second_files, 1)}
    streamed = {"day_2/deep/stores 100%.csv": 2, "day_1/products.csv": 1}
    assert trigger(second_files, arrival_time=-400 * 86_400) == streamed
    assert trigger({"staff.csv": "a"}, 0, sweep=True) == expected
    assert trigger({}, 0, sweep=True) == expected


def test_entity_without_bronze_data_streams_as_empty_table(spark, tmp_path, lake):
    export = write_bronze(
        tmp_path / "export", stores=[(1, "S1")], transactions=[(1, "T1")]
    )
    append_to_bronze(spark, lake, export, PRODUCTS)
    streams = [
        partial(stream_history, spark, lake.bronze, lake.silver, STORES),
        partial(stream_transactions, spark, lake.bronze, lake.silver),
        partial(
            stream_sales_feed,
            spark,
            lake.bronze,
            *get_current_dimensions(spark, export),
            lake.gold,
        ),
        partial(
            stream_top_region,
            spark,
            lake.bronze,
            *get_current_dimensions(spark, export),
            lake.gold,
        ),
    ]
    assert [run_stream().count() for run_stream in streams] == [0] * 4
    append_to_bronze(spark, lake, export, STORES, TRANSACTIONS)
    assert [run_stream().count() for run_stream in streams] == [1] * 4


def test_rollback_is_rejected_on_streamed_lake_to_prevent_duplicates(
    spark, tmp_path, lake
):
    export = write_bronze(
        tmp_path / "export", transactions=[(1, "T1"), (2, "T2"), (3, "T3")]
    )
    append_to_bronze(spark, lake, export, TRANSACTIONS)
    run_stream = partial(
        stream_sales_feed,
        spark,
        lake.bronze,
        *get_current_dimensions(spark, export),
        lake.gold,
    )
    run_stream()
    files = list_parquet_files(lake.root)
    with pytest.raises(StreamedLakeError, match="sales_feed"):
        roll_back_batch(spark, lake.root, "day_2")
    assert list_parquet_files(lake.root) == files
    assert collect_sorted_tuples(run_stream(), "transaction_id") == [
        ("T1",),
        ("T2",),
        ("T3",),
    ]
