"""Test customer erasure, reloads of modified files and the sales quality gate on synthetic data."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.lakes import append_to_bronze
from tests.support import (
    SimulatedCrash,
    list_parquet_files,
    collect_sorted_tuples,
    write_bronze,
    write_landing_files,
)
from tests.test_medallion import (
    DAY_1_FILES,
    DAY_2_FILES,
    PRODUCTS_HEADER,
    SALE_DATE,
    TRANSACTIONS_HEADER,
    read_top_regions,
)
from tillhouse.cli import main
from tillhouse.plans.erasure import (
    ErasedLakeError,
    find_departed_customers,
    erase_customers,
)
from tillhouse.plans.gate import PUBLISHED, publish_or_quarantine_sales
from tillhouse.plans.medallion import run_medallion
from tillhouse.plans.reload import reload_rewritten_files
from tillhouse.plans.rollback import Rollback
from tillhouse.plans.silver import update_silver
from tillhouse.quality.audit import audit_lake
from tillhouse.sources.tables import Table


def test_erasure_removes_customer_from_all_lake_files(spark, tmp_path, lake):
    batches = [
        (
            [(1, "C7", "Gone"), (2, "c7 ", "Gone"), (1, "C2", "Stays")],
            [(1, "T1", None, "C7")],
        ),
        (
            [(40, " c2", "Stays")],
            [(40, "T1", None, "C2"), (40, "T2", None, " c7"), (40, "T3")],
        ),
    ]
    for batch_index, (customers, sales) in enumerate(batches):
        export_dir = write_bronze(
            tmp_path / str(batch_index), customers=customers, transactions=sales
        )
        append_to_bronze(spark, lake, export_dir)
        update_silver(spark, lake.bronze, lake.silver)
    main(["gold", lake.root])
    main(["gate", lake.root, "--require", "customer_id"])

    report_df = erase_customers(
        spark, lake.root, find_departed_customers(spark, lake.root, date(2026, 2, 1))
    )
    assert {("customers_raw", 4, 2, 0, 2), ("sales", 3, 3, 2, 1)} < set(
        collect_sorted_tuples(report_df)
    )
    files = list_parquet_files(lake.root)
    file_contents = str(
        [pq.ParquetFile(file).read().to_pylist() for file in files]
    ).lower()
    assert (
        "stays" in file_contents
        and "gone" not in file_contents
        and "c7" not in file_contents
    )
    main(["erase", lake.root, "--absent-since", "2026-02-01"])
    assert list_parquet_files(lake.root) == files


def test_reload_replaces_rewritten_files_and_recovers_from_crash(spark, tmp_path, lake):
    landing_dir = write_landing_files(tmp_path / "landing", DAY_1_FILES | DAY_2_FILES)
    run_medallion(spark, landing_dir, lake.root)
    sales_csv = "T2,2026-03-15,C2,P1,S2,99,5,Cash\nT1,2026-03-15,C1,P1,S1,3,1,Card\n"
    sales_csv += "T3,2026-03-15,,P1,S1,2"
    modified_files = {
        "day_1/transactions.csv": f"{TRANSACTIONS_HEADER},note\n{sales_csv}",
        "day_2/products.csv": PRODUCTS_HEADER,
    }
    write_landing_files(
        tmp_path / "landing",
        modified_files | {"day_3/products.csv": f"{PRODUCTS_HEADER}\nP1,,,,0,0"},
    )
    assert collect_sorted_tuples(
        reload_rewritten_files(spark, landing_dir, lake.root).drop("entity_name")
    ) == [
        ("day_1/products.csv", "unchanged", 0, 0, 1),
        ("day_1/stores.csv", "unchanged", 0, 0, 2),
        ("day_1/transactions.csv", "reloaded", 1, 2, 2),
        ("day_2/products.csv", "reloaded", 1, 0, 0),
        ("day_2/transactions.csv", "unchanged", 0, 0, 1),
    ]
    assert read_top_regions(spark, lake) == [(SALE_DATE, "West", 49.0)]

    write_landing_files(
        tmp_path / "landing",
        {"day_1/products.csv": f"{PRODUCTS_HEADER}\nP1,Tea,Food,Tins,100,4"},
    )
    with mock.patch.object(
        Rollback, "_drop_from_bronze", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        reload_rewritten_files(spark, landing_dir, lake.root)
    main(["reload", landing_dir, lake.root])
    assert read_top_regions(spark, lake) == [(SALE_DATE, "West", 499.0)]
    assert audit_lake(spark, lake.root).filter("NOT in_step").isEmpty()


def test_reload_does_not_restore_erased_customers(spark, tmp_path, lake):
    def write_transaction_file(customer_id: str) -> str:
        sales_csv = f"{TRANSACTIONS_HEADER}\nT1,2026-03-15,{customer_id},P1,S1,3,1,Card"
        return write_landing_files(
            tmp_path / "landing", {"transactions.csv": sales_csv}
        )

    landing_dir = write_transaction_file("C1")
    run_medallion(spark, landing_dir, lake.root)
    erase_customers(spark, lake.root, spark.sql("SELECT 'C1' AS customer_id"))
    files = list_parquet_files(lake.root)
    with pytest.raises(ErasedLakeError):
        main(["reload", landing_dir, lake.root])
    assert list_parquet_files(lake.root) == files

    main(["reload", write_transaction_file("C2"), lake.root, "--landing-is-erased"])
    assert collect_sorted_tuples(
        Table(spark, lake.gold, "sales").read(), "customer_id"
    ) == [("C2",)]


def test_sales_move_between_published_and_quarantined(spark, lake):
    def run_quality_gate(*rows):
        sales_df = spark.createDataFrame(
            rows, "transaction_id string, region string, net_sales_amount double"
        )
        return collect_sorted_tuples(
            publish_or_quarantine_sales(
                sales_df, lake.gold, required=["transaction_id", "region"]
            )
        )

    run_quality_gate(
        ("mended", None, 1.0),
        ("spoilt", "West", 2.0),
        ("blank", "", 3.0),
        (None, None, 4.0),
    )
    updated_rows = [
        ("mended", "East", 1.5),
        ("spoilt", None, 2.0),
        ("blank", "", 3.0),
        (None, "West", 4.0),
    ]
    assert run_quality_gate(*updated_rows, ("new", None, None)) == [
        (None, "transaction_id,region", "transaction_id", "held", 4.0),
        ("mended", "region", None, "released", 1.5),
        ("new", None, "region", "held", None),
        ("spoilt", None, "region", "recalled", 2.0),
    ]
    published_df = Table(spark, lake.gold, PUBLISHED).read()
    assert collect_sorted_tuples(published_df, "transaction_id") == [
        ("blank",),
        ("mended",),
    ]
