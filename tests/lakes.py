"""Helpers to load dirty test data into a lake and validate its tables against reference SQL."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from tests.odd_bronze import generate_dirty_rows
from tests.support import (
    assert_same_rows,
    collect_records,
    run_duckdb_query,
    write_bronze,
)
from tillhouse.entities import DIMENSIONS, ENTITIES, Entity
from tillhouse.lake import Lake, get_bronze_table
from tillhouse.sources.tables import Table
from tillhouse.sql import load_sql

SILVER_STATEMENTS = {
    "transactions": "dedup_transactions",
    **{f"{d.name}_source": f"conform_{d.name}" for d in DIMENSIONS},
    **{f"{d.name}_scd2": f"{d.name}_scd2" for d in DIMENSIONS},
}


def export_dirty_subset(lake: Lake, predicate: Callable[[int, int], bool]) -> str:
    """Write dirty rows matching `predicate(load_day, row_index)` to a directory beside the lake."""
    rows_by_table = {
        name: [
            row for row_index, row in enumerate(rows) if predicate(row[0], row_index)
        ]
        for name, rows in generate_dirty_rows().items()
    }
    return write_bronze(Path(lake.root).parent / uuid.uuid4().hex, **rows_by_table)


def append_to_bronze(
    spark: SparkSession, lake: Lake, export_dir: str, *entities: Entity
) -> None:
    for entity in entities or ENTITIES:
        source_df = get_bronze_table(spark, export_dir, entity.name).read()
        get_bronze_table(spark, lake.bronze, entity.name).append(source_df)


def assert_tables_match(
    spark: SparkSession,
    layer_dir: str,
    queries_by_table: Mapping[str, str],
    export_dir: str,
) -> None:
    for table_name, query_name in queries_by_table.items():
        actual = collect_records(Table(spark, layer_dir, table_name).read())
        assert_same_rows(actual, run_duckdb_query(load_sql(query_name), export_dir))
