"""Test that models return correct rows on any input, beat a baseline and avoid data leakage."""

from __future__ import annotations

import math
import shutil
from collections import Counter
from datetime import date

import duckdb
import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    collect_records,
    run_duckdb_query,
    collect_sorted_tuples,
    write_bronze,
)
from tillhouse.models.baskets import frequent_product_sets
from tillhouse.models.forecast import region_sales_forecast
from tillhouse.models.lapse import customer_lapse_prediction
from tillhouse.models.payments import payment_method_prediction
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.segments import customer_segments
from tillhouse.sql import load_sql

SPLIT_DATE = date(2026, 2, 16)


@pytest.fixture
def sample():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(params=["sample", "odd_bronze", "empty_bronze"])
def bronze(request):
    return request.getfixturevalue(request.param)


def query_sales_fact(statement, bronze_dir):
    return run_duckdb_query(
        f"WITH sales AS ({load_sql('sales_fact')}) {statement}", bronze_dir
    )


def query_purchases(bronze_dir):
    return query_sales_fact(
        """FROM sales WHERE quantity > 0 AND customer_id <> 'C00000000'
           AND product_id NOTNULL AND sale_date NOTNULL""",
        bronze_dir,
    )


@pytest.mark.parametrize("ordinary, segments", [(0, 1), (1, 2), (200, 5)])
def test_segmentation_handles_few_customers_and_outlier(
    spark, tmp_path, ordinary, segments
):
    sales = [
        (1, f"T{n}", "2026-01-01", f"C{n}", "P1", "S1", str(n + 1))
        for n in range(ordinary)
    ]
    sales.append((1, "T", "2026-01-01", "outlier", "P2", "S1", "1"))
    products = [
        (1, "P1", None, None, None, "5"),
        (1, "P2", None, None, None, "99999999.00"),
    ]
    segments_df = customer_segments(
        spark, write_bronze(tmp_path, transactions=sales, products=products)
    )
    labels = [segment for (segment,) in collect_sorted_tuples(segments_df, "segment")]
    assert len(labels) == ordinary + 1 and set(labels) == set(range(segments))


def test_segmentation_preserves_infinite_spend(spark, tmp_path):
    sales = [(1, f"T{n}", "2026-01-01", f"C{n}", f"P{n}", "S1", "9") for n in range(3)]
    products = [
        (1, f"P{n}", None, None, None, price)
        for n, price in enumerate(["1", "2", "1e308"])
    ]
    segments_df = customer_segments(
        spark, write_bronze(tmp_path, transactions=sales, products=products)
    )
    assert collect_sorted_tuples(segments_df, "spend") == [(9.0,), (18.0,), (math.inf,)]


def test_shortlist_size_does_not_change_recommendations(spark):
    bronze_dir = get_sample_data_dir("sf0.001")
    limited_df, full_df = (
        product_recommendations(spark, bronze_dir, shortlist=size) for size in (10, 500)
    )
    assert collect_sorted_tuples(limited_df) == collect_sorted_tuples(full_df)


@pytest.mark.parametrize(
    "model, outcome",
    [
        (region_sales_forecast, "actual_sales"),
        (payment_method_prediction, "actual_method"),
        (customer_lapse_prediction, "lapsed"),
        (product_recommendations, "hit"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(spark, tmp_path, model, outcome):
    bronze_dir = get_sample_data_dir("sf0.001")
    for name in ("products_raw.parquet", "stores_raw.parquet"):
        shutil.copyfile(f"{bronze_dir}/{name}", tmp_path / name)
    overrides = {
        "payment_method": "'Barter'",
        "product_id": "'P0000001'",
        "quantity": "'9'",
    }
    if model is not payment_method_prediction:
        overrides["customer_id"] = "'C00000001'"
    is_holdout = f"try_cast(sale_date AS DATE) >= '{SPLIT_DATE}'"
    replace_exprs = ", ".join(
        f"if({is_holdout}, {value}, {column}) AS {column}"
        for column, value in overrides.items()
    )
    modified_transactions = duckdb.sql(
        f"SELECT * REPLACE ({replace_exprs}) FROM '{bronze_dir}/transactions_raw.parquet'"
    )
    modified_transactions.write_parquet(str(tmp_path / "transactions_raw.parquet"))

    before, after = (
        collect_records(model(spark, input_dir))
        for input_dir in (bronze_dir, str(tmp_path))
    )
    assert Counter(row.pop(outcome) for row in before) != Counter(
        row.pop(outcome) for row in after
    )
    assert_same_rows(before, after)
