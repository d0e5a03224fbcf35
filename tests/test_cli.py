"""Tests for the CLI, using a synthetic feed with PascalCase headers."""

from __future__ import annotations

import pytest

from tests.support import collect_sorted_tuples, write_landing_files
from tillhouse.cli import main
from tillhouse.lake import Lake
from tillhouse.reports import REPORTS
from tillhouse.sources.tables import Table

FILES = {
    "day_1/Products.csv": (
        "ProductID,ProductName,Category,SubCategory,UnitPrice,CostPrice\nP1,,,,10,"
    ),
    "day_1/Stores.csv": "StoreID,StoreName,City,Region\nS1,Hall,Ayr,West",
    "day_1/Customers.csv": "CustomerID,FirstName,LastName,Gender,BirthDate,City,JoinDate\nC1",
    "day_1/Transactions.csv": (
        "TransactionID,Date,CustomerID,ProductID,StoreID,Quantity,Discount,PaymentMethod\n"
        "T1,2026-03-15,C1,P1,S1,2,3,Card"
    ),
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    return write_landing_files(tmp_path_factory.mktemp("landing"), FILES)


@pytest.fixture(scope="module")
def built(spark, landing, tmp_path_factory) -> str:
    """Build the bronze, silver and gold layers and return the lake root."""
    root = str(tmp_path_factory.mktemp("lake"))
    main(["bronze", landing, root, "--pascal-case"])
    main(["silver", root, "--strict"])
    main(["gold", root])
    return root


@pytest.fixture
def printed(spark, capsys):
    def run_cli(*argv: str) -> str:
        main(argv)
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_published_totals_can_be_backfilled_and_queried(built, printed):
    main(["publish", built])
    main(["backfill", built, "2026-03-01", "2026-03-31"])
    assert "|2026-03-15|West|17.0|true|" in printed(
        "sql", built, "FROM gold.daily_region_sales"
    )


def test_sql_command_supports_pascal_case_columns(built, printed):
    query = """
        SELECT TransactionID, Date, NetSalesAmount, StoreName
        FROM gold.sales JOIN silver.stores_scd2 USING (StoreID)
        WHERE __END_AT IS NULL"""
    assert "|T1|2026-03-15|17.0|Hall|" in printed("sql", built, query, "--pascal-case")


def test_report_accepts_options_and_writes_output_table(spark, built, printed):
    gold_dir = Lake(built).gold
    printed(
        "report",
        "customer_value",
        built,
        "--as-of",
        "2026-03-20",
        "--store-in",
        gold_dir,
    )
    report_df = Table(spark, gold_dir, "customer_value").read()
    assert collect_sorted_tuples(report_df) == [("C1", None, 1, 1, 5, 17.0, "Card")]


def test_landing_directory_can_be_inspected_before_load(landing, lake, printed):
    assert printed("plan", landing, lake.root).count("|pending|") == len(FILES)
    assert "|S1|Hall|Ayr|West|day_1/Stores.csv|" in printed(
        "preview", landing, "stores"
    )
    assert "|store_id,store_name|storeid,storename|1|" in printed(
        "check-layout", landing
    )


def test_check_layout_applies_rule_and_pascal_case_options(landing, printed):
    output = printed("check-layout", landing, "--pascal-case", "--rule", "tore=stores")
    assert "|day_1/Stores.csv|stores|||1|0|0|" in output and "Products" not in output
    with pytest.raises(SystemExit):
        main(["check-layout", landing, "--rule", "stores"])


def test_ingest_writes_load_log(built, printed):
    query = "SELECT status, count(logged_at), sum(rows_loaded) FROM bronze.load_log GROUP BY 1"
    assert "|loaded|4|4|" in printed("sql", built, query)


def test_audit_passes_after_streaming_merge_and_compaction(landing, lake, printed):
    main(["bronze", landing, lake.root, "--pascal-case"])
    main(["stream-silver", lake.root])
    main(["merge-gold", lake.root, "1"])
    main(["compact", lake.root])
    assert printed("audit", lake.root).count("|1|1|true|") == 8


def test_stream_ingests_same_files_as_batch_load(landing, lake, printed):
    main(["stream", landing, lake.root])
    assert "day_1" not in printed("plan", landing, lake.root)


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert set(REPORTS) <= set(capsys.readouterr().out.split())


def test_no_sweep_option_defers_hidden_files_to_next_sweep(spark, tmp_path, lake):
    landing = write_landing_files(
        tmp_path / "landing", {"stores.csv": "a\n1", "_stores.csv": "a\n2"}
    )
    stores_table = Table(spark, lake.bronze, "stores_raw")
    main(["stream", landing, lake.root, "--no-sweep"])
    assert collect_sorted_tuples(stores_table.read(), "a") == [("1",)]
    main(["stream", landing, lake.root])
    assert collect_sorted_tuples(stores_table.read(), "a") == [("1",), ("2",)]
