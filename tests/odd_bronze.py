"""Dirty bronze data sampled from small value pools to exercise every tie-breaking and null rule.

All names, IDs and malformed values are synthetic test data.
"""

from __future__ import annotations

import random
from pathlib import Path

from tests.support import ingestion_timestamp, write_bronze

LOAD_DAYS = [-50, -31, -10, 5, 16, 20, 31, 32, 45, 59, 60, 70]

_CUSTOMERS = ["C00000000", "C1", "c1", "C1 ", "C2", "C3", "C4", "C5", "Ç6", "", None]
_PRODUCTS = ["P1", "p1", "P2", "P3", "P4", "P5", "", None]
_STORES = ["S1", "S1 ", "S2", "S3", None]
_BAD_DATES = [None, "", " ", "n/a", "2026-02-30", "15/03/2026", "0000-00-00"]
_DATES = [
    "1990-03-05",
    " 1990-3-5 ",
    "1900-01-01",
    "2025-12",
    "2026",
    "2025-11-30T08:00",
]
_PRICES = [
    "12.5",
    "+12.50",
    "12.50E0",
    "3",
    ".5",
    "0",
    "-1.25",
    "0.0005",
    "12,50",
    "€3",
    None,
]


def generate_dirty_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Return input tuples for `make_bronze_rows`, keyed by entity name."""
    rng = random.Random(seed)

    def sample_rows(n_rows: int, *value_pools: list) -> list[tuple]:
        rows = [
            tuple(map(rng.choice, (LOAD_DAYS, *value_pools))) for _ in range(n_rows)
        ]
        return rows + rng.sample(rows, n_rows // 10)

    sale_dates = [
        str(ingestion_timestamp(day).date())
        for day in (-60, -45, 2, 3, 9, 16, 31, 32, 46, 47, 72)
    ]
    transactions = sample_rows(
        1500,
        [f"T{i}" for i in range(700)] + ["T1"] * 200 + ["t1", "", None, None],
        sale_dates * 3 + ["2026-1-9", "2026-01-16 10:00", "1970-01-01"] + _BAD_DATES,
        _CUSTOMERS + ["C-gone", "C-unknown"],
        _PRODUCTS + ["P-gone", "P-new", "P-unknown"],
        _STORES + ["S-unknown"],
        [
            "1",
            "1",
            "2",
            " 3 ",
            "002",
            "+4",
            "-1",
            "0",
            "2.0",
            "two",
            "3000000000",
            None,
        ],
        [None, None, "0", "0.50", "1e2", "10%", ""],
        ["Card", "Card", "card", "Cash", "Cash ", "", None],
    )
    sale = ("T-copied", "2026-01-02", "C1", "P1", "S1")
    duplicate_rows = [(day, *sale, "1", None, "Card") for day in (6, 7, 8, 8)]
    shifted_null_rows = [(9, *sale, None, "1", "Card")]
    basket_rows = [
        (
            20,
            f"T-{day}-{product}",
            f"2026-01-1{day}",
            "C2",
            product,
            "S2",
            "1",
            None,
            "Cash",
        )
        for day in range(6)
        for product in ("P2", "P3", "P4")
    ]
    customers = sample_rows(
        60,
        _CUSTOMERS,
        ["Ann", "ANN ", "Zoë", "ミロ", " ", None],
        ["Lee", "lee", "Øst", "a||b", "", None],
        ["F", "m", None],
        _DATES[:3] * 4 + _BAD_DATES,
        ["Ayr", "ayr", "", None],
        _DATES * 2 + _BAD_DATES,
    )
    names = ["Tea", 'Pan 8"', "🍵"]
    categories = ["Food", "FOOD", None]
    products = sample_rows(
        80, _PRODUCTS, names, categories, ["Tins", None], _PRICES, _PRICES
    )
    products.append((-50, "P-gone", "Lamp", "Home", None, "99999999.00", "1"))
    products.append((45, "P-new", "Mat", None, None, "4"))
    regions = ["West", "west", "Ærlund", "East", None]
    stores = sample_rows(40, _STORES, ["Hall", None], ["Ayr", ""], regions)
    return {
        "transactions": transactions + duplicate_rows + shifted_null_rows + basket_rows,
        "customers": customers + [(-50, "C-gone")],
        "products": products,
        "stores": stores,
    }


def write_dirty_bronze(output_dir: Path) -> str:
    return write_bronze(output_dir, **generate_dirty_rows())
