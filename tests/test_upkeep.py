"""Test lake migration, compaction and auditing. All rows and paths are synthetic."""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.lakes import (
    SILVER_STATEMENTS,
    append_to_bronze,
    assert_tables_match,
    export_dirty_subset,
)
from tests.support import (
    list_parquet_files,
    count_parquet_rows,
    collect_sorted_tuples,
    write_bronze,
    write_landing_files,
)
from tillhouse.entities import PRODUCTS
from tillhouse.lake import get_bronze_table
from tillhouse.naming import PASCAL_CASE_HEADERS
from tillhouse.operators.upsert import UpsertTable
from tillhouse.plans.bronze import plan_ingest
from tillhouse.plans.compaction import compact, compact_silver
from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.migration import import_bronze
from tillhouse.plans.silver import update_silver
from tillhouse.quality.audit import audit_lake
from tillhouse.sources.tables import PARTITION_COLUMN, Table


def test_import_bronze_normalizes_column_names_paths_and_timestamps(
    spark, configure, tmp_path, lake
):
    configure({"spark.sql.session.timeZone": "Europe/Amsterdam"})
    # This UTC time falls in Amsterdam's ambiguous hour at the end of daylight saving time.
    loaded_at = datetime(2025, 10, 26, 1, 30)
    exported = {
        "StoreID": ["S1", "S2"],
        "source_file_path": [
            "hdfs://old/landing/day_1/stores.csv",
            "hdfs://old/landing2/s.csv",
        ],
        "snapshot_batch": ["day_1", "unknown"],
        "ingestion_ts": [loaded_at.replace(tzinfo=timezone.utc)] * 2,
    }
    pq.write_table(pa.table(exported), tmp_path / "stores_raw.parquet")
    import_bronze(
        spark, str(tmp_path), lake.root, PASCAL_CASE_HEADERS, "hdfs://old/landing"
    )

    stored_df = get_bronze_table(spark, lake.bronze, "stores").read()
    assert collect_sorted_tuples(
        stored_df, "store_id", "source_file_path", "ingestion_ts"
    ) == [
        ("S1", "day_1/stores.csv", loaded_at),
        ("S2", "hdfs://old/landing2/s.csv", loaded_at),
    ]
    landing = write_landing_files(
        tmp_path / "landing", {"day_1/stores.csv": "StoreID\nS1"}
    )
    assert collect_sorted_tuples(
        plan_ingest(spark, landing, lake.bronze), "status"
    ) == [("already_loaded",)]


@pytest.mark.parametrize("file_count", [2, 16])
def test_compaction_clusters_files_by_key_range(spark, tmp_path, file_count):
    table = Table(spark, str(tmp_path), "things")
    unclustered_df = (
        spark.range(40_000).repartition(file_count).withColumn(PARTITION_COLUMN, lit(1))
    )
    table.replace(
        unclustered_df.union(
            spark.range(-1, 0, numPartitions=1).withColumn(PARTITION_COLUMN, lit(2))
        )
    )
    untouched_files = list_parquet_files(f"{table.path}/{PARTITION_COLUMN}=2")
    target_file_bytes = table.part_size(1).bytes // 2

    assert compact(table, ["id"], target_file_bytes) == [1]
    keys_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in list_parquet_files(f"{table.path}/{PARTITION_COLUMN}=1")
    ]
    assert 2 <= len(keys_per_file) <= 3 and sum(sorted(keys_per_file), []) == list(
        range(40_000)
    )
    assert untouched_files <= list_parquet_files(table.path)
    assert compact(table, ["id"], target_file_bytes) == []


def test_compaction_drops_superseded_rows_and_repartitions_upserts(spark, tmp_path):
    target = UpsertTable(Table(spark, str(tmp_path), "things"), "id", "at", col("at"))
    for sequence in (1, 2, 3):
        target.upsert(
            spark.range(sequence * 10, sequence * 10 + 15).withColumn(
                "at", lit(sequence)
            )
        )
    rows = collect_sorted_tuples(target.table.read())
    compact(target.table, ["id"], part_of=target.part_of)
    assert collect_sorted_tuples(target.table.read_with_part()) == [
        (*row, row[1]) for row in rows
    ]
    assert count_parquet_rows(list_parquet_files(target.table.path)) == len(rows) == 35
    assert compact(target.table, ["id"], part_of=target.part_of) == []


def test_compacted_silver_supports_incremental_updates(
    spark, configure, lake, odd_bronze
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    append_to_bronze(spark, lake, export_dirty_subset(lake, lambda day, _: day < 40))
    update_silver(spark, lake.bronze, lake.silver)
    file_count = len(list_parquet_files(lake.silver))
    compact_silver(spark, lake.silver)
    assert len(list_parquet_files(lake.silver)) < file_count / 2

    append_to_bronze(spark, lake, export_dirty_subset(lake, lambda day, _: day >= 40))
    update_silver(spark, lake.bronze, lake.silver)
    assert_tables_match(spark, lake.silver, SILVER_STATEMENTS, odd_bronze)


def test_audit_detects_stale_or_modified_tables(spark, tmp_path, lake):
    def get_out_of_sync_tables():
        return collect_sorted_tuples(
            audit_lake(spark, lake.root).filter("NOT in_step").drop("in_step")
        )

    sale = (1, "T1", "2026-01-01", "C1", "P1", "S1", "2")
    store = (1, "S1", "Hall", None, "West")
    append_to_bronze(
        spark, lake, write_bronze(tmp_path / "a", transactions=[sale], stores=[store])
    )
    update_silver(spark, lake.bronze, lake.silver)
    refresh_gold(spark, lake.silver, lake.gold)
    assert get_out_of_sync_tables() == []

    history = Table(spark, lake.silver, "stores_scd2")
    swapped_columns = {"store_name": col("city"), "city": col("store_name")}
    history.replace_parts(
        history.read_with_part().withColumns(swapped_columns), history.parts()
    )
    products_export = write_bronze(
        tmp_path / "b", products=[(2, "P1", None, None, None, "5")]
    )
    append_to_bronze(spark, lake, products_export, PRODUCTS)
    assert get_out_of_sync_tables() == [
        ("products_scd2", 0, 1),
        ("products_source", 0, 1),
        ("sales", 1, 1),
        ("stores_scd2", 1, 1),
    ]
