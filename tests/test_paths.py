from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tillhouse.entities import RETAIL_RULES, EntityRule
from tillhouse.functions.paths import extract_batch_label, file_name, resolve_entity


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize(
    "path, entity",
    [
        ("day_1/shop_export_Customers.csv", "customers"),
        ("day_1/Shop_Export_PRODUCTS.csv", "products"),
        ("day_1/employee_master.csv", None),
        ("day_1/store_transactions.csv", "stores"),
        ("day_1/restore.log", "stores"),
        ("day_1/transactions/export.csv", None),
    ],
)
def test_resolves_entity_from_first_rule_matching_file_name(spark, path, entity):
    assert evaluate(spark, resolve_entity(file_name(lit(path)), RETAIL_RULES)) == entity


def test_entity_rules_are_configurable(spark):
    rules = [EntityRule("TRANSACTION", "sales"), *RETAIL_RULES]
    assert (
        evaluate(spark, resolve_entity(lit("store_transactions.csv"), rules)) == "sales"
    )
    assert evaluate(spark, resolve_entity(lit("stores.csv"), [])) is None


@pytest.mark.parametrize(
    "path, label",
    [
        ("lake/landing/day2/a.csv", "day2"),
        ("lake/landing/2026-03-16/a.csv", "2026-03-16"),
        ("lake/landing/a.csv", "unknown"),
        ("lake/landing/day2/deep/er/a.csv", "day2"),
        ("lake/landing/day2/old/landing/day1/a.csv", "day1"),
        ("lake/landing/landing/day1/a.csv", "landing"),
        ("lake/Landing/day2/a.csv", "lake"),
        ("day2/a.csv", "day2"),
    ],
)
def test_batch_label(spark, path, label):
    assert evaluate(spark, extract_batch_label(lit(path))) == label


def test_landing_marker_is_matched_literally(spark):
    assert (
        evaluate(spark, extract_batch_label(lit("a/in.box/b/inxbox/c/d"), "/in.box/"))
        == "b"
    )
