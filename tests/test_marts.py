from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import collect_sorted_tuples
from tillhouse.plans import marts

TRANSACTION = (
    "transaction_id string, sale_date string, customer_id string, product_id string,"
    " store_id string, quantity int, discount {money}, payment_method string"
)


def priced(spark, product_id, store_id, quantity, discount, price=10.0, money="double"):
    row = ("T1", "2026-03-15", "C1", product_id, store_id, quantity, discount, "Card")
    products = [("P1", price), (None, price)]
    sales_df = marts.price_sales(
        spark.createDataFrame([row], TRANSACTION.format(money=money)),
        spark.createDataFrame(products, f"product_id string, unit_price {money}"),
        spark.createDataFrame(
            [("S1", "West"), (None, "East")], "store_id string, region string"
        ),
    )
    assert sales_df.columns == list(marts.SALES_COLUMNS)
    [sale] = collect_sorted_tuples(
        sales_df, "region", "discount", "gross_sales_amount", "net_sales_amount"
    )
    return sale


@pytest.mark.parametrize(
    "transaction, expected",
    [
        pytest.param(
            ("P1", "S1", 2, 3.0), ("West", 3.0, 20.0, 17.0), id="discount is an amount"
        ),
        pytest.param(
            ("P1", "S1", 3, None), ("West", None, 30.0, 30.0), id="no discount"
        ),
        pytest.param(
            ("P1", "S1", 1, 25.0),
            ("West", 25.0, 10.0, -15.0),
            id="discount above gross",
        ),
        pytest.param(
            ("P1", "S1", None, 1.0), ("West", 1.0, None, None), id="no quantity"
        ),
        pytest.param(("p1", "S1 ", 2, 1.0), (None, 1.0, None, None), id="unknown ids"),
        pytest.param(
            (None, None, 2, 1.0), (None, 1.0, None, None), id="null ids match nothing"
        ),
    ],
)
def test_pricing(spark, transaction, expected):
    assert priced(spark, *transaction) == expected


def test_decimal_amounts_preserve_precision(spark):
    sale = priced(
        spark, "P1", "S1", 3, None, price=Decimal("0.10"), money="decimal(18, 2)"
    )
    assert sale[-1] == Decimal("0.30")


def create_sales_df(spark, rows):
    schema = "sale_date string, region string, payment_method string, net_sales_amount double"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(
    "amounts, winner",
    [
        pytest.param(
            [("West", 30.0), ("East", 20.0), ("East", 30.0)],
            ("East", 50.0),
            id="summed",
        ),
        pytest.param(
            [("West", 50.0), ("East", 50.0)], ("East", 50.0), id="tie by name"
        ),
        pytest.param(
            [("West", 0.1), ("West", 0.2), ("East", 0.3)], ("East", 0.3), id="in cents"
        ),
        pytest.param(
            [("East", 5.0), (None, 5.0)], (None, 5.0), id="null region wins a tie"
        ),
        pytest.param(
            [("East", None), ("West", -5.0)], ("West", -5.0), id="null total is last"
        ),
        pytest.param([("West", None), ("East", None)], ("East", None), id="no amounts"),
    ],
)
def test_top_region(spark, amounts, winner):
    rows = [("2026-03-15", region, "Card", amount) for region, amount in amounts]
    rows += [(None, "North", "Card", 20.0), (None, "South", "Card", 10.0)]
    ranking_df = marts.top_region_per_day(
        marts.region_totals(create_sales_df(spark, rows))
    )
    assert collect_sorted_tuples(ranking_df) == [
        (None, "North", 20.0),
        ("2026-03-15", *winner),
    ]


@pytest.mark.parametrize(
    "rivals, winner",
    [
        pytest.param([("Cash", 40.0)], ("Card", 2, 30.0), id="by count"),
        pytest.param(
            [("Cash", 25.0), ("Cash", 10.0)], ("Cash", 2, 35.0), id="then by total"
        ),
        pytest.param(
            [("Cash", 15.0), ("Cash", 15.0)], ("Card", 2, 30.0), id="then by name"
        ),
        pytest.param(
            [(None, 15.0), (None, 15.0)], (None, 2, 30.0), id="null method first"
        ),
        pytest.param(
            [("Cash", None)] * 3, ("Cash", 3, None), id="unpriced sales count"
        ),
    ],
)
def test_preferred_payment(spark, rivals, winner):
    rows = [
        ("2026-03-15", "West", *sale)
        for sale in [("Card", 20.0), ("Card", 10.0), *rivals]
    ]
    ranking_df = marts.top_payment_per_region(
        marts.payment_totals(create_sales_df(spark, rows))
    )
    assert collect_sorted_tuples(ranking_df) == [("2026-03-15", "West", *winner)]
