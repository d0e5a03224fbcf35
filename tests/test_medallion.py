"""End-to-end tests of the pipeline from landing files to gold. All test data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    SimulatedCrash,
    list_parquet_files,
    crash_after,
    collect_sorted_tuples,
    write_landing_files,
)
from tillhouse.cli import main
from tillhouse.operators.conform import MissingColumnError
from tillhouse.plans.medallion import run_medallion
from tillhouse.sources.tables import Table

TRANSACTIONS_HEADER = "transaction_id,sale_date,customer_id,product_id,store_id,quantity,discount,payment_method"
PRODUCTS_HEADER = "product_id,product_name,category,sub_category,unit_price,cost_price"
STORES_HEADER = "store_id,store_name,city,region"

DAY_1_FILES = {
    "day_1/products.csv": f"{PRODUCTS_HEADER}\nP1,Tea,Food,Tins,10,4",
    "day_1/stores.csv": f"{STORES_HEADER}\nS1,Hall,Ayr,West\nS2,Depot,Ely,East",
    "day_1/transactions.csv": (
        f"{TRANSACTIONS_HEADER}\nT1,2026-03-15,C1,P1,S1,3,1,Card\nT2,2026-03-15,C2,P1,S2,2,5,Cash"
    ),
    "day_1/transactions_broken.csv.gz": "junk",
}
DAY_2_FILES = {
    "day_2/products.csv": f"{PRODUCTS_HEADER}\nP1,Tea,Food,Tins,20,4",
    "day_2/transactions.csv": (
        "store_id,quantity,transaction_id,product_id,sale_date\nS2,4,T2,P1,2026-03-15"
    ),
}
SALE_DATE = date(2026, 3, 15)


def read_top_regions(spark, lake):
    return collect_sorted_tuples(Table(spark, lake.gold, "region_highest_sales").read())


def test_incremental_load_corrects_and_restates_earlier_days(spark, tmp_path, lake):
    report_df = run_medallion(
        spark, write_landing_files(tmp_path / "landing", DAY_1_FILES), lake.root
    )
    failed_files = collect_sorted_tuples(
        report_df.filter("status = 'error'"), "file_path"
    )
    assert failed_files == [("day_1/transactions_broken.csv.gz",)]
    assert read_top_regions(spark, lake) == [(SALE_DATE, "West", 29.0)]
    assert Table(spark, lake.silver, "customers_current").read().isEmpty()

    for _ in range(2):
        run_medallion(
            spark,
            write_landing_files(tmp_path / "landing", DAY_2_FILES, arrived=100),
            lake.root,
        )
        assert read_top_regions(spark, lake) == [(SALE_DATE, "East", 80.0)]
        assert collect_sorted_tuples(
            Table(spark, lake.gold, "payment_preference").read()
        ) == [
            (SALE_DATE, "East", None, 1, 80.0),
            (SALE_DATE, "West", "Card", 1, 59.0),
        ]


def test_backfill_recovers_from_crash_after_each_step(spark, tmp_path, lake):
    landing_dir = write_landing_files(tmp_path / "landing", DAY_1_FILES | DAY_2_FILES)
    for step in ("bronze.load", "bronze", "silver", "gold.sales"):
        with pytest.raises(SimulatedCrash):
            run_medallion(spark, landing_dir, lake.root, on_stored=crash_after(step))
        assert not Table(spark, lake.gold, "region_highest_sales").exists()
    run_medallion(spark, landing_dir, lake.root)
    assert read_top_regions(spark, lake) == [(SALE_DATE, "East", 80.0)]
    versions_df = Table(spark, lake.silver, "products_scd2").read()
    assert collect_sorted_tuples(versions_df, "unit_price") == [(10.0,), (20.0,)]


def test_layer_failure_skips_downstream_layers(spark, tmp_path, lake):
    landing_dir = write_landing_files(tmp_path / "landing", {"restore.log": "step\nok"})
    with pytest.raises(MissingColumnError):
        run_medallion(spark, landing_dir, lake.root)
    assert not Table(spark, lake.gold, "sales").exists()


def test_empty_landing_dir_produces_empty_tables(spark, tmp_path, lake):
    run_medallion(spark, write_landing_files(tmp_path / "landing", {}), lake.root)
    assert read_top_regions(spark, lake) == []
    run_medallion(
        spark, write_landing_files(tmp_path / "landing", DAY_1_FILES), lake.root
    )
    assert read_top_regions(spark, lake) == [(SALE_DATE, "West", 29.0)]


def test_rolled_back_batch_can_be_reingested(spark, tmp_path, lake):
    landing_dir = write_landing_files(tmp_path / "landing", DAY_1_FILES | DAY_2_FILES)
    main(["run", landing_dir, lake.root])
    main(["withdraw", lake.root, "day_2"])
    assert read_top_regions(spark, lake) == [(SALE_DATE, "West", 29.0)]

    write_landing_files(
        tmp_path / "landing",
        {"day_2/products.csv": f"{PRODUCTS_HEADER}\nP1,Tea,Food,Tins,11,4"},
    )
    main(["run", landing_dir, lake.root])
    assert read_top_regions(spark, lake) == [(SALE_DATE, "East", 44.0)]


def test_restart_rewrites_sales_only_if_silver_changed(spark, tmp_path, lake):
    sales_table = Table(spark, lake.gold, "sales")
    files_per_run = []
    for arrival_time, landing_files in ((0, DAY_1_FILES), (100, DAY_2_FILES)):
        landing_dir = write_landing_files(
            tmp_path / "landing", landing_files, arrival_time
        )
        with pytest.raises(SimulatedCrash):
            run_medallion(
                spark, landing_dir, lake.root, on_stored=crash_after("gold.sales")
            )
        files_per_run.append(list_parquet_files(sales_table.path))
    run_medallion(spark, landing_dir, lake.root)
    assert files_per_run[0] != files_per_run[1] == list_parquet_files(sales_table.path)
    assert read_top_regions(spark, lake) == [(SALE_DATE, "East", 80.0)]
