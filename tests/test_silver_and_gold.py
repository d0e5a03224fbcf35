from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from tests.lakes import (
    SILVER_STATEMENTS,
    append_to_bronze,
    assert_tables_match,
    export_dirty_subset,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    simulate_interrupted_write,
    list_parquet_files,
    collect_records,
    count_parquet_rows,
    run_duckdb_query,
    collect_sorted_tuples,
    write_bronze,
)
from tillhouse.entities import STORES, TRANSACTIONS
from tillhouse.lake import get_bronze_table
from tillhouse.operators.conform import MissingColumnError
from tillhouse.plans.backfill import backfill_daily_sales, publish_daily_sales
from tillhouse.plans.marts import SALES_COLUMNS
from tillhouse.plans.queries import products_scd2
from tillhouse.plans.rollback import roll_back_batch, roll_back_files
from tillhouse.plans.sales_merge import merge_sales, update_sales
from tillhouse.plans.silver import update_silver
from tillhouse.plans.views import Views
from tillhouse.sources.tables import Table
from tillhouse.sql import load_sql


def test_incremental_silver_matches_full_rebuild(spark, lake):
    """Load 3 has late-arriving rows, and load 4 ties on ingestion time with all other loads."""

    def assign_load(day, row_number):
        return 4 if row_number % 5 == 0 else 1 if day < 0 else 3 if day < 32 else 2

    for load in (1, 2, 3, 4):
        append_to_bronze(
            spark,
            lake,
            export_dirty_subset(lake, lambda *row: assign_load(*row) == load),
        )
        update_silver(spark, lake.bronze, lake.silver)
        cumulative_export = export_dirty_subset(
            lake, lambda *row: assign_load(*row) <= load
        )
        assert_tables_match(spark, lake.silver, SILVER_STATEMENTS, cumulative_export)

    files = list_parquet_files(lake.silver)
    update_silver(spark, lake.bronze, lake.silver)
    assert list_parquet_files(lake.silver) == files


def test_run_is_replayed_after_crash_before_saving_progress(spark, lake, odd_bronze):
    append_to_bronze(spark, lake, export_dirty_subset(lake, lambda day, _: day < 0))
    update_silver(spark, lake.bronze, lake.silver)
    saved_progress = {
        path: path.read_bytes() for path in Path(lake.silver, "_progress").iterdir()
    }
    append_to_bronze(
        spark, lake, export_dirty_subset(lake, lambda day, _: 0 <= day < 40)
    )
    update_silver(spark, lake.bronze, lake.silver)
    for path, content in saved_progress.items():
        path.write_bytes(content)

    append_to_bronze(spark, lake, export_dirty_subset(lake, lambda day, _: day >= 40))
    update_silver(spark, lake.bronze, lake.silver)
    assert_tables_match(spark, lake.silver, SILVER_STATEMENTS, odd_bronze)


def test_corrupt_tables_are_rebuilt_from_bronze(spark, lake, odd_bronze):
    append_to_bronze(spark, lake, odd_bronze)
    update_silver(spark, lake.bronze, lake.silver)
    for name in ("transactions", "stores_scd2", "products_source"):
        simulate_interrupted_write(Table(spark, lake.silver, name))
    update_silver(spark, lake.bronze, lake.silver)
    assert_tables_match(spark, lake.silver, SILVER_STATEMENTS, odd_bronze)


def test_update_silver_reports_missing_bronze_column(spark, lake, odd_bronze):
    without_city = Views(spark, odd_bronze).raw(STORES).drop("city")
    get_bronze_table(spark, lake.bronze, "stores").append(without_city)
    with pytest.raises(MissingColumnError, match="city"):
        update_silver(spark, lake.bronze, lake.silver)


def test_missing_bronze_path_leaves_silver_unchanged(spark, lake, odd_bronze):
    update_silver(spark, odd_bronze, lake.silver)
    files = list_parquet_files(lake.silver)
    with pytest.raises(FileNotFoundError):
        update_silver(spark, f"{odd_bronze}-typo", lake.silver)
    assert list_parquet_files(lake.silver) == files


def make_sale_row(
    load_day,
    transaction_id,
    product="P1",
    store="S1",
    quantity="1",
    sale_date="2026-01-01",
):
    return (load_day, transaction_id, sale_date, "C1", product, store, quantity)


def make_product_row(load_day, product_id, price):
    return (load_day, product_id, None, None, None, price)


def test_changed_run_updates_only_for_changed_rows(spark, tmp_path, lake):
    first_export = write_bronze(
        tmp_path / "first",
        transactions=[
            make_sale_row(1, "resent"),
            make_sale_row(1, "corrected"),
            make_sale_row(-40, "repriced", product="P2"),
            make_sale_row(-40, "located", store="S2"),
            make_sale_row(-70, "untouched"),
        ],
        products=[make_product_row(1, "P1", "5"), make_product_row(1, "P2", "5")],
    )
    second_export = write_bronze(
        tmp_path / "second",
        transactions=[
            make_sale_row(40, "resent"),
            make_sale_row(40, "corrected", quantity="2"),
            (40, "blank"),
        ],
        products=[
            make_product_row(40, "P1", "6"),
            make_product_row(41, "P1", "5"),
            make_product_row(40, "P2", "7"),
        ],
        stores=[(40, "S2", None, None, "West")],
    )
    sales = Table(spark, lake.gold, "sales")
    untouched_files = []
    for run, export in enumerate([first_export, second_export, None], 1):
        if export:
            append_to_bronze(spark, lake, export)
        update_silver(spark, lake.bronze, lake.silver)
        update_sales(spark, lake.silver, lake.gold, run)
        untouched_files.append(list_parquet_files(f"{sales.path}/table_part=202510"))
    assert dict(
        collect_sorted_tuples(sales.read(), "transaction_id", "changed_run")
    ) == {
        **dict.fromkeys(["resent", "untouched"], 1),
        **dict.fromkeys(["corrected", "repriced", "located", "blank"], 2),
    }
    assert untouched_files[0] and untouched_files[0] == untouched_files[-1]


def test_merge_sales_writes_only_changed_rows(spark, tmp_path, lake):
    sales = [make_sale_row(1, f"T{i}", product=f"P{i % 100}") for i in range(500)]
    views = Views(spark, write_bronze(tmp_path / "export", transactions=sales))
    transactions = views.typed(TRANSACTIONS)
    table = Table(spark, lake.gold, "sales")

    def merge(df, price, run):
        products = spark.createDataFrame(
            [("P1", price), ("P2", 1.0)], ["product_id", "unit_price"]
        )
        files = list_parquet_files(table.path)
        merge_sales(df, products, views.current(STORES), lake.gold, run)
        return count_parquet_rows(
            list_parquet_files(table.path)
            - files
            - list_parquet_files(f"{table.path}/_priced_with")
        )

    assert merge(transactions, 5.0, run=1) == 500
    assert merge(transactions.limit(0), 6.0, run=2) == 5 + 5
    assert merge(transactions, 6.0, run=3) == 0
    # Crash after restating the sales, then revert the price to the last saved value.
    with mock.patch.object(Table, "replace", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        merge(transactions.limit(0), 7.0, run=4)
    merge(transactions.limit(0), 6.0, run=5)
    assert (
        collect_sorted_tuples(table.read().filter("product_id = 'P1'"), "unit_price")
        == [(6.0,)] * 5
    )


def test_backfill_overwrites_only_requested_date_range(spark, lake):
    def create_sales_df(*rows):
        return spark.createDataFrame(
            rows, "sale_date date, region string, net_sales_amount double"
        )

    before = date(2025, 12, 30)
    start = date(2025, 12, 31)
    in_emptied_month = date(2026, 1, 10)
    end = date(2026, 2, 1)
    after = date(2026, 2, 2)
    published = create_sales_df(
        *[(day, "West", 1.0) for day in (None, before, start, in_emptied_month)]
    )
    publish_daily_sales(published, lake.gold)
    for _ in range(2):
        current_sales = create_sales_df(
            *[(day, "East", 2.0) for day in (None, before, start, end, after)]
        )
        assert collect_sorted_tuples(
            backfill_daily_sales(current_sales, lake.gold, start, end)
        ) == [
            (None, "West", 1.0, False),
            (before, "West", 1.0, False),
            (start, "East", 2.0, True),
            (end, "East", 2.0, True),
        ]


@pytest.mark.parametrize("withdrawn_day", [-50, 31, 70])
def test_batch_rollback_matches_build_without_batch(
    spark, lake, odd_bronze, withdrawn_day
):
    append_to_bronze(spark, lake, export_dirty_subset(lake, lambda day, _: day < 70))
    update_silver(spark, lake.bronze, lake.silver)
    append_to_bronze(spark, lake, export_dirty_subset(lake, lambda day, _: day == 70))
    report = roll_back_batch(spark, lake.root, f"day_{withdrawn_day}")

    remaining = export_dirty_subset(lake, lambda day, _: day != withdrawn_day)
    assert_tables_match(spark, lake.silver, SILVER_STATEMENTS, remaining)
    bronze_records = collect_records(
        get_bronze_table(spark, lake.bronze, "transactions").read()
    )
    assert_same_rows(
        bronze_records, run_duckdb_query("FROM transactions_raw", remaining)
    )
    for name, *row_counts in collect_sorted_tuples(report):
        statement = load_sql(SILVER_STATEMENTS[name])
        before, after = run_duckdb_query(statement, odd_bronze), run_duckdb_query(
            statement, remaining
        )
        assert row_counts == [
            len(before),
            len(after),
            sum(row not in before for row in after),
        ]


def test_rollback_of_unknown_batch_is_noop(spark, lake, odd_bronze):
    append_to_bronze(spark, lake, odd_bronze)
    update_silver(spark, lake.bronze, lake.silver)
    files = list_parquet_files(lake.silver)
    report = roll_back_batch(spark, lake.root, "DAY_31")
    assert report.filter("rows_before <> rows_after OR rows_rewritten > 0").isEmpty()
    assert report.count() == 7 and list_parquet_files(lake.silver) == files


def test_rollback_of_duplicate_file_restores_overwritten_correction(
    spark, tmp_path, lake
):
    transactions = [
        make_sale_row(1, "T1"),
        make_sale_row(2, "T1", quantity="5"),
        make_sale_row(3, "T1"),
    ]
    append_to_bronze(
        spark, lake, write_bronze(tmp_path / "export", transactions=transactions)
    )
    report = roll_back_files(spark, lake.root, ["lake/landing/day_3/transactions.csv"])
    assert ("transactions", 1, 1, 1) in collect_sorted_tuples(report)
    assert collect_sorted_tuples(
        Table(spark, lake.silver, "transactions").read(), "quantity"
    ) == [(5,)]
    assert get_bronze_table(spark, lake.bronze, "transactions").read().count() == 2
