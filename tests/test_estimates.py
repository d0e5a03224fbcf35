"""Tests that sketch-based estimates match exact results within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import (
    get_sample_data_dir,
    collect_records,
    run_duckdb_query,
    collect_sorted_tuples,
)
from tillhouse.analytics.estimates import (
    approx_distinct_customers,
    approx_sale_quantiles,
)
from tillhouse.entities import BRONZE_LINEAGE, ENTITIES
from tillhouse.operators.heavy_hitters import find_heavy_hitters
from tillhouse.quality.values import approx_bronze_profile, approx_hot_keys
from tillhouse.sql import load_sql


@pytest.fixture(params=["sample", "odd", "empty"])
def bronze(request, odd_bronze, empty_bronze):
    return {
        "sample": get_sample_data_dir("sf0.1"),
        "odd": odd_bronze,
        "empty": empty_bronze,
    }[request.param]


def pair_by_key(estimates, exact_rows, *key_columns):
    estimates_by_key = {
        tuple(row[name] for name in key_columns): row for row in estimates
    }
    exact_by_key = {tuple(row[name] for name in key_columns): row for row in exact_rows}
    assert estimates_by_key.keys() == exact_by_key.keys() and len(
        estimates_by_key
    ) == len(estimates)
    return [(estimates_by_key[key], exact_by_key[key]) for key in estimates_by_key]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_customers(spark, bronze):
    exact_sql = f"""
        WITH visits AS (
            FROM ({load_sql("enrich_with_region")}) WHERE sale_date NOTNULL AND customer_id NOTNULL
        )
        SELECT DISTINCT region, sale_date,
               count(*) OVER day AS sales,
               count(DISTINCT customer_id) OVER day AS daily,
               count(DISTINCT customer_id) OVER (
                   PARTITION BY region ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING
               ) AS monthly
        FROM visits WINDOW day AS (PARTITION BY region, sale_date)"""
    estimates = collect_records(approx_distinct_customers(spark, bronze))
    for actual, expected in pair_by_key(
        estimates, run_duckdb_query(exact_sql, bronze), "region", "sale_date"
    ):
        assert actual["sale_count"] == expected["sales"]
        assert is_close(actual["day_customers"], expected["daily"])
        assert is_close(actual["customers_28d"], expected["monthly"])


def test_hot_keys(spark, bronze):
    exact_sql = """
        SELECT name, value, count(*) AS held, (SELECT count(*) FROM transactions_raw) AS total
        FROM transactions_raw UNPIVOT (value FOR name IN (customer_id, product_id, store_id))
        GROUP BY name, value"""
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(approx_hot_keys(spark, bronze))
    }
    for name, value, exact_count, total in (
        row.values() for row in run_duckdb_query(exact_sql, bronze)
    ):
        if (name, value) in reported:
            estimate, reported_total = reported.pop((name, value))
            assert (
                exact_count >= 0.005 * total
                and abs(estimate - exact_count) <= 0.001 * total
            )
            assert reported_total == total
        else:
            assert exact_count < 0.01 * total
    assert not reported


@pytest.mark.parametrize("is_hot", ["id < 5000", "id >= 495000", "id % 100 = 0"])
def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark, is_hot):
    value = when(expr(is_hot), "hot").otherwise(col("id").cast("string"))
    df = spark.range(500_000, numPartitions=3).select(value.alias("key"))
    [(_, key, estimate, total)] = collect_sorted_tuples(
        find_heavy_hitters(df, ["key"], share=0.01)
    )
    assert (key, total) == ("hot", 500_000) and abs(estimate - 5000) <= 500


def test_bronze_profile(spark, bronze):
    exact_sql = " UNION ALL ".join(f"""SELECT '{entity.name}' AS entity_name,
                   date_trunc('month', ingestion_ts)::DATE AS load_month,
                   column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
                   max(length(text)) AS max_length, count(DISTINCT text) AS distinct_estimate
            FROM {entity.name}_raw UNPIVOT INCLUDE NULLS (
                text FOR column_name IN (COLUMNS(* EXCLUDE ({", ".join(BRONZE_LINEAGE)}))))
            GROUP BY ALL""" for entity in ENTITIES)
    estimates = collect_records(approx_bronze_profile(spark, bronze))
    key_columns = ("entity_name", "load_month", "column_name")
    for actual, expected in pair_by_key(
        estimates, run_duckdb_query(exact_sql, bronze), *key_columns
    ):
        assert is_close(
            actual.pop("distinct_estimate"), expected.pop("distinct_estimate")
        )
        assert actual == expected
