"""Tests for importing Parquet exports into bronze tables. All rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import list_parquet_files, make_bronze_rows, collect_sorted_tuples
from tillhouse.entities import STORES
from tillhouse.lake import get_bronze_table
from tillhouse.plans.migration import import_bronze

ROWS = make_bronze_rows(STORES, [(1, "S1", "Hall"), (2, "S2", None)])

WRITERS = {
    "file": lambda path: pq.write_table(ROWS, path),
    "folder": lambda path: pq.write_to_dataset(ROWS, path),
    "subfolders": lambda path: pq.write_to_dataset(ROWS, path, ["snapshot_batch"]),
}


@pytest.mark.parametrize("layout", WRITERS)
def test_import_copies_files_verbatim_unless_partitioned(spark, tmp_path, lake, layout):
    export_dir = tmp_path / "100% export"
    export_dir.mkdir()
    WRITERS[layout](export_dir / "stores_raw.parquet")
    import_bronze(spark, str(export_dir), lake.root)
    table = get_bronze_table(spark, lake.bronze, STORES.name)
    assert collect_sorted_tuples(
        table.read([1]), "store_id", "store_name", "snapshot_batch"
    ) == [
        ("S1", "Hall", "day_1"),
        ("S2", None, "day_2"),
    ]
    source_bytes, target_bytes = (
        set(map(Path.read_bytes, list_parquet_files(path)))
        for path in (export_dir, table.path)
    )
    assert (source_bytes == target_bytes) == (layout != "subfolders")
