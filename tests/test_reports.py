"""Test the reports against hand-calculated results for a small synthetic dataset.

On February 9, the price of Tea changes from 10 to 12 and the Hall store moves from West to East.
With current dimension values, the four sales net 23, 15, -12 and null (unknown product and store).
"""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import ingestion_timestamp, collect_sorted_tuples, write_bronze
from tillhouse.analytics import customers, products, sales
from tillhouse.quality import deliveries

JAN, FEB = date(2026, 1, 1), date(2026, 2, 1)
JAN_5 = date(2026, 1, 5)
JAN_12 = date(2026, 1, 12)
FEB_10 = date(2026, 2, 10)

FIRST_FILE = "lake/landing/day_6/transactions.csv"

SAMPLE_BRONZE_ROWS = {
    "products": [
        (-60, "P1", "Tea", "Food", "Tins", "10", "4"),
        (1, "P2", "Mug", "Home", "Cups", "5", None),
        (40, "P1", "Tea", "Food", "Tins", "12", "4"),
    ],
    "stores": [
        (-60, "S1", "Hall", "Ayr", "West"),
        (-60, "S2", "Depot", "Ely", "East"),
        (40, "S1", "Hall", "Ayr", "East"),
        (40, "S2", "Depot", "Ely", "East"),
    ],
    "customers": [
        (1, "C1", "Ann", "Lee", "F", "1990-03-05", "Ayr", "2026-01-02"),
        (1, "C2", "Bo", "Øst", None, None, "Ayr", "2026-01-20"),
        (40, "C1", "Ann", "Lee", "F", "1990-03-05", "Ely", "2026-01-02"),
    ],
    "transactions": [
        (6, "T1", "2026-01-05", "C1", "P1", "S1", "2", "1", "Card"),
        (7, "T1", "2026-01-05", "C1", "P1", "S1", "2", "1", "Card"),
        (14, "T2", "2026-01-12", "C1", "P2", "S1", "1", None, "Cash"),
        (42, "T2", "2026-01-12", "C1", "P2", "S1", "3", None, "Cash"),
        (42, "T3", "2026-02-10", "C2", "P1", "S2", "-1", None, "Card"),
        (42, "T4", "2026-02-10", "C1", "P9", "S9", "1", None, "Card"),
    ],
}

EXPECTED = {
    sales.category_margin: [
        (JAN, "Food", "Tins", 1, 1, 23, 8, 15),
        (JAN, "Home", "Cups", 1, 0, None, None, None),
        (FEB, None, None, 1, 0, None, None, None),
        (FEB, "Food", "Tins", 1, 1, -12, -4, -8),
    ],
    sales.top_products_by_region: [
        (JAN, "East", 1, "P1", 2, 23),
        (JAN, "East", 2, "P2", 3, 15),
        (FEB, "East", 1, "P1", -1, -12),
    ],
    sales.sales_rollup: [
        ("month", JAN, None, None, 2, 1, 5, 38),
        ("month", FEB, None, None, 2, 2, 0, -12),
        ("region", JAN, "East", None, 2, 1, 5, 38),
        ("region", FEB, None, None, 1, 1, 1, None),
        ("region", FEB, "East", None, 1, 1, -1, -12),
        ("store", JAN, "East", "S1", 2, 1, 5, 38),
        ("store", FEB, None, "S9", 1, 1, 1, None),
        ("store", FEB, "East", "S2", 1, 1, -1, -12),
        ("total", None, None, None, 4, 2, 5, 26),
    ],
    sales.store_rolling_sales: [
        ("S1", JAN_5, 23, 23, 23, None),
        ("S1", JAN_12, 15, 15, 38, 23),
        ("S2", FEB_10, -12, -12, -12, None),
    ],
    sales.sales_point_in_time: [
        ("T1", JAN_5, "C1", "P1", "S1", "West", 2, 10, 1, "Card", 20, 19),
        ("T2", JAN_12, "C1", "P2", "S1", "West", 3, 5, None, "Cash", 15, 15),
        ("T3", FEB_10, "C2", "P1", "S2", "East", -1, 12, None, "Card", -12, -12),
        ("T4", FEB_10, "C1", "P9", "S9", None, 1, None, None, "Card", None, None),
    ],
    sales.sales_restatement: [
        ("T1", False, True, True, "West", "East", 19, 23),
        ("T2", True, False, True, "West", "East", 5, 15),
    ],
    products.price_change_effect: [("P1", ingestion_timestamp(40), 10, 12, 0, -1)],
    products.product_snapshot_diff: [
        ("P1", "changed", "unit_price", 10, 12),
        ("P2", "added", None, None, 5),
    ],
    customers.customer_value: [
        ("C1", "Ely", 3, 3, 31, 38, "Card"),
        ("C2", "Ayr", 1, 1, 31, -12, "Card"),
    ],
    customers.cohort_retention: [(JAN, 0, 2, 1, 0.5), (JAN, 1, 2, 2, 1)],
    customers.customer_change_log: [
        ("C1", ingestion_timestamp(40), "city", "Ayr", "Ely")
    ],
    deliveries.redelivery_audit: [
        ("T1", 2, 2, 1, ingestion_timestamp(6), ingestion_timestamp(7), "repeated"),
        ("T2", 2, 2, 2, ingestion_timestamp(14), ingestion_timestamp(42), "corrected"),
    ],
    deliveries.copied_files: [
        ("lake/landing/day_14/transactions.csv", 1, ingestion_timestamp(14), None),
        ("lake/landing/day_42/transactions.csv", 3, ingestion_timestamp(42), None),
        ("lake/landing/day_6/transactions.csv", 1, ingestion_timestamp(6), None),
        ("lake/landing/day_7/transactions.csv", 1, ingestion_timestamp(7), FIRST_FILE),
    ],
    deliveries.late_arrival_profile: [
        (JAN_5, 1, 0, 1, 1),
        (JAN_12, 1, 1, 2, 2),
        (FEB_10, 2, 0, 1, 1),
    ],
    deliveries.hash_change_counts: [
        ("customers", ingestion_timestamp(1), 2, 0, 2, 0, 0),
        ("customers", ingestion_timestamp(40), 1, 0, 0, 1, 0),
        ("products", ingestion_timestamp(-60), 1, 0, 1, 0, 0),
        ("products", ingestion_timestamp(1), 1, 0, 1, 0, 0),
        ("products", ingestion_timestamp(40), 1, 0, 0, 1, 0),
        ("stores", ingestion_timestamp(-60), 2, 0, 2, 0, 0),
        ("stores", ingestion_timestamp(40), 2, 0, 0, 1, 1),
    ],
    deliveries.layer_reconciliation: [
        ("day_14", 1, 1, 0, 1, 0, 0, None),
        ("day_42", 1, 3, 3, 0, 1, 1, 3),
        ("day_6", 1, 1, 0, 1, 0, 0, None),
        ("day_7", 1, 1, 1, 0, 0, 0, 23),
    ],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(spark, tmp_path, report):
    assert (
        collect_sorted_tuples(
            report(spark, write_bronze(tmp_path, **SAMPLE_BRONZE_ROWS))
        )
        == EXPECTED[report]
    )
