"""Shared test helpers for building small inputs and comparing rows."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand

from tillhouse.entities import BRONZE_LINEAGE, ENTITIES, INGESTION_TS, Entity
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import Table


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def ingestion_timestamp(day: int) -> datetime:
    """Return 04:00 on the given day of 2026. Day 1 is January 1; lower values count backward."""
    return datetime(2025, 12, 31, 4) + timedelta(days=day)


def make_bronze_rows(entity: Entity, rows: Iterable[Sequence]) -> pa.Table:
    """Build bronze rows with lineage from `(load_day, *values)` tuples; omitted values are null."""
    records = [
        {
            **dict(zip(entity.columns, values)),
            "source_file_path": f"lake/landing/day_{day}/{entity.name}.csv",
            "source_file_name": f"{entity.name}.csv",
            "snapshot_batch": f"day_{day}",
            INGESTION_TS: ingestion_timestamp(day),
            "entity_name": entity.name,
        }
        for day, *values in rows
    ]
    column_types = dict.fromkeys([*entity.columns, *BRONZE_LINEAGE], pa.string())
    return pa.Table.from_pylist(
        records, pa.schema({**column_types, INGESTION_TS: pa.timestamp("us")})
    )


def write_bronze(folder: Path, **rows_by_entity: Iterable[Sequence]) -> str:
    """Write the four bronze tables as one Parquet file each; omitted entities get empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for entity in ENTITIES:
        table = make_bronze_rows(entity, rows_by_entity.get(entity.name, ()))
        pq.write_table(table, folder / f"{entity.name}_raw.parquet")
    return str(folder)


def write_landing_files(
    folder: Path, contents: Mapping[str, str | bytes], arrived: int = 0
) -> str:
    """Write landing files in order, with mtimes one second apart starting at offset `arrived`."""
    folder.mkdir(parents=True, exist_ok=True)
    for mtime, (name, content) in enumerate(contents.items(), 1_770_000_000 + arrived):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (mtime, mtime))
    return str(folder)


def list_parquet_files(path: str) -> set[Path]:
    """Recursively list the Parquet files under `path`. File names change on every rewrite."""
    return {file for file in Path(path).rglob("*.parquet") if file.is_file()}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_after(last_step: str) -> Callable[[str], None]:
    """Return a callback that raises `SimulatedCrash` as soon as `last_step` is stored."""

    def on_stored(step: str) -> None:
        if step == last_step:
            raise SimulatedCrash

    return on_stored


def with_task_failures(df: DataFrame) -> DataFrame:
    """Wrap `df` so that every task that evaluates a row fails."""
    return df.filter(
        assert_true(rand() > rand() + 1, "task failed on purpose").isNull()
    )


def with_transient_task_failures(df: DataFrame) -> DataFrame:
    """Wrap `df` so that each task fails on its first attempt, after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def get_final_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total size in bytes of the shuffle files it writes."""

    def get_shuffle_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for file in Path(spark.conf.get("spark.local.dir")).glob("*/*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return file_sizes

    # Spark deletes a shuffle's files when it is garbage collected, so poll while the job runs.
    baseline_sizes, observed_sizes = get_shuffle_file_sizes(), {}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        while wait([future], timeout=0.02).not_done:
            observed_sizes |= get_shuffle_file_sizes()
    future.result()
    return sum(
        size
        for file, size in (observed_sizes | get_shuffle_file_sizes()).items()
        if file not in baseline_sizes
    )


def simulate_interrupted_write(table: Table) -> None:
    """Simulate a write to `table` that crashes during the file swap."""
    FileSystem(table.spark, table.path).make_folder(table.path)
    with mock.patch.object(
        FileSystem, "rename", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        table.replace(table.spark.range(1))


def count_parquet_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(query: str, folder: str) -> list[dict]:
    """Run a query in DuckDB, with each Parquet file in `folder` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match as multisets, tolerating float error from summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: dict) -> tuple[list, list]:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0:.6g}" if isinstance(value, float) else "" for value in row.values()
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return found == wanted and type(found) is type(wanted)
