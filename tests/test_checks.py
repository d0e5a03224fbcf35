"""Tests that data quality checks detect bad data. The SQL comparison tests cover valid data."""

from __future__ import annotations

from datetime import date

from tests.support import collect_sorted_tuples, write_bronze
from tillhouse.entities import DIMENSIONS, STORES, EntityRule
from tillhouse.lake import SilverDimension
from tillhouse.operators.temporal import flag_timeline_violations
from tillhouse.plans.migration import import_bronze
from tillhouse.plans.silver import update_silver
from tillhouse.quality.keys import history_integrity
from tillhouse.quality.lineage import feed_volume_check, routing_audit
from tillhouse.quality.prices import suspect_prices
from tillhouse.quality.values import spelling_variants

VIOLATION_TYPES = ("gap", "overlap", "redundant", "unfinished")


def test_flags_each_timeline_violation_type_separately(spark):
    versions = [
        ("sound", None, 1, 2),
        ("sound", "B", 2, None),
        ("gap", "A", 1, 2),
        ("gap", "B", 3, None),
        ("overlap", "A", 1, None),
        ("overlap", "B", 2, None),
        ("redundant", None, 1, 2),
        ("redundant", None, 2, None),
        ("unfinished", "A", 1, 2),
    ]
    history_df = spark.createDataFrame(
        versions, "id string, value string, start_at int, end_at int"
    )
    flagged_df = flag_timeline_violations(history_df, ["id"])
    assert {
        violation: collect_sorted_tuples(flagged_df.filter(violation), "id")
        for violation in VIOLATION_TYPES
    } == {violation: [(violation,)] for violation in VIOLATION_TYPES}


def test_integrity_check_detects_duplicate_history_rows(spark, tmp_path, lake):
    import_bronze(
        spark, write_bronze(tmp_path / "export", stores=[(1, "S1")]), lake.root
    )
    update_silver(spark, lake.bronze, lake.silver)
    history_table = SilverDimension(spark, lake.silver, STORES).history.table
    history_table.append(history_table.read())
    metrics = {
        name: counts
        for name, *counts in collect_sorted_tuples(history_integrity(spark, lake.root))
    }
    assert len(metrics) == len(DIMENSIONS)
    assert metrics["stores"] == [1, 2, 2, 0, 1, 1, 0]


def test_volume_check_flags_missing_low_and_high_weekly_loads(spark, tmp_path):
    rows_by_week = {0: 10, 1: 10, 2: 10, 3: 4, 5: 30, 6: 10}
    stores = [
        (1 + 7 * week, "S1")
        for week, row_count in rows_by_week.items()
        for _ in range(row_count)
    ]
    anomalies_df = feed_volume_check(spark, write_bronze(tmp_path, stores=stores))
    assert collect_sorted_tuples(
        anomalies_df, "load_day", "row_count", "usual_rows", "verdict"
    ) == [
        (date(2026, 1, 22), 4, 10.0, "low"),
        (date(2026, 1, 29), 0, 10.0, "missing"),
        (date(2026, 2, 5), 30, 10.0, "high"),
    ]


def test_routing_audit_flags_files_rerouted_by_new_rules(spark, tmp_path):
    bronze_dir = write_bronze(
        tmp_path, stores=[(1, "S1"), (2, "S1")], products=[(1, "P1")]
    )
    audit_df = routing_audit(spark, bronze_dir, [EntityRule("store", "stores")])
    assert collect_sorted_tuples(audit_df) == [
        ("products", "products.csv", 1, 1, None, True),
        ("stores", "stores.csv", 2, 2, "stores", False),
    ]


def test_variants_map_to_most_frequent_spelling(spark, tmp_path):
    regions = ["west", "west", "West", "WEST\t", "East", None]
    stores = [(1, f"S{i}", None, None, region) for i, region in enumerate(regions)]
    assert collect_sorted_tuples(
        spelling_variants(spark, write_bronze(tmp_path, stores=stores))
    ) == [
        ("region", "WEST\t", 1, "west"),
        ("region", "West", 1, "west"),
    ]


def test_suspect_prices_are_classified_with_sales_totals(spark, tmp_path):
    prices = {
        "placeholder": "99999999",
        "none": "n/a",
        "free": "0",
        "nan": "NaN",
        "loss": "1",
    }
    prices |= {f"sound {i}": "4" for i in range(9)}
    products = [
        (1, name, None, None, None, price, "2") for name, price in prices.items()
    ]
    sales = [(1, f"T{i}", None, None, "placeholder", None, "2") for i in range(3)]
    suspect_df = suspect_prices(
        spark, write_bronze(tmp_path, products=products, transactions=sales)
    )
    assert collect_sorted_tuples(
        suspect_df, "product_id", "verdict", "sale_count", "net_sales"
    ) == [
        ("free", "invalid", 0, None),
        ("loss", "below_cost", 0, None),
        ("nan", "invalid", 0, None),
        ("none", "missing", 0, None),
        ("placeholder", "outlier", 3, 599_999_994.0),
    ]
