"""Tests for listing, validating and ingesting landing files. All file contents are synthetic."""

from __future__ import annotations

import bz2
import gzip

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    SimulatedCrash,
    simulate_interrupted_write,
    list_parquet_files,
    ingestion_timestamp,
    crash_after,
    collect_sorted_tuples,
    write_bronze,
    write_landing_files,
)
from tillhouse.entities import EntityRule
from tillhouse.lake import get_bronze_table
from tillhouse.plans.bronze import (
    LoadOptions,
    UnreadableFileError,
    ingest_landing,
    plan_ingest,
    preview_landing,
    summarise_ingest,
)
from tillhouse.plans.migration import import_bronze
from tillhouse.quality.layout import check_layout
from tillhouse.quality.lineage import loaded_files
from tillhouse.quality.values import profile_column_completeness
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.landing import Landing, build_landing_manifest
from tillhouse.sources.landing_tasks import ArrowStore
from tillhouse.sources.ledger import FileLedger
from tillhouse.sources.tables import Table

SINGLE_STORE_CSV = "store_id,region\nS1,West"


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "drop zone é"


def get_file_statuses(report):
    files = collect_sorted_tuples(report, "file_path", "status", "rows_loaded")
    return {path: (status, row_count) for path, status, row_count in files}


def read_bronze_stores(spark, lake):
    return get_bronze_table(spark, lake.bronze, "stores").read()


def test_manifest_lists_all_files_recursively(spark, landing):
    files = {f"landing/day_{day}/a/b/Stores.csv": "é" for day in range(40)}
    files |= {"x/landing/_SUCCESS": "", "x/landing/day_1/.products": "ab"}
    files |= {"x/landing/.a.csv.crc": "sum"}
    manifest = collect_sorted_tuples(
        build_landing_manifest(spark, write_landing_files(landing, files))
    )
    assert len(manifest) == 43
    assert manifest[0] == (
        "landing/day_0/a/b/Stores.csv",
        "Stores.csv",
        2,
        "landing",
        "stores",
    )
    assert manifest[-3:] == [
        ("x/landing/.a.csv.crc", ".a.csv.crc", 3, "unknown", None),
        ("x/landing/_SUCCESS", "_SUCCESS", 0, "unknown", None),
        ("x/landing/day_1/.products", ".products", 2, "day_1", "products"),
    ]


def test_wide_directory_tree_is_listed_only_on_executors(spark, landing, monkeypatch):
    files = {f"day_{day}/{feed}/stores.csv": "" for day in range(300) for feed in "ab"}
    driver_calls = []
    original_entries = ArrowStore.entries
    monkeypatch.setattr(
        ArrowStore,
        "entries",
        lambda *args: driver_calls.append(1) or original_entries(*args),
    )
    manifest_df = build_landing_manifest(spark, write_landing_files(landing, files))
    assert [
        path for (path,) in collect_sorted_tuples(manifest_df, "file_path")
    ] == sorted(files)
    assert driver_calls == []


def test_ingests_from_session_configured_filesystem(spark, landing, lake):
    files = {
        "a/stores.csv": SINGLE_STORE_CSV,
        "_stores.gz": gzip.compress(SINGLE_STORE_CSV.encode()),
    }
    write_landing_files(landing, files | {"stores.gz": "junk"})
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.shop.link./drops", landing.parent.as_uri())
    report = ingest_landing(session, f"viewfs://shop/drops/{landing.name}", lake.root)
    assert get_file_statuses(report) == dict.fromkeys(files, ("loaded", 1)) | {
        "stores.gz": ("error", 0)
    }


def test_executors_validate_compressed_files_on_session_configured_filesystem(
    spark, landing, monkeypatch
):
    compressed = bz2.compress(SINGLE_STORE_CSV.encode())
    # Both files are synthetic; the second is deliberately truncated.
    write_landing_files(landing, {"a [1].bz2": compressed, "b.bz2": compressed[:-9]})
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.depot.link./drops", landing.parent.as_uri())
    source = Landing(session, f"viewfs://depot/drops/{landing.name}")
    files = source.list_files()
    driver_calls = []
    original_open = FileSystem.open
    monkeypatch.setattr(
        FileSystem, "open", lambda *args: driver_calls.append(1) or original_open(*args)
    )

    def validate_files():
        rows = source.with_headers(files, lit(True)).collect()
        return {row.file_path: (row.header, row.error is None) for row in rows}

    expected = {"a [1].bz2": (["store_id", "region"], True), "b.bz2": (None, False)}
    assert validate_files() == expected
    assert driver_calls == []
    (landing / "b.bz2").unlink()
    assert validate_files() == expected


def test_ingest_reports_one_status_per_file_and_is_idempotent(spark, landing, lake):
    files = {
        "day_1/stores.csv": SINGLE_STORE_CSV,
        "day_1/staff.csv": SINGLE_STORE_CSV,
        "day_1/stores_none.csv": "",
        "day_1/stores_none.csv.gz": "",
        "day_1/stores_header.csv": "store_id,floor_area\n \r\n",
        "day_1/stores_blank.csv": "\n\t\n",
        "day_1/stores_plain.csv.gz": "store_id,shelves\nS1,4",
    }
    first_report = ingest_landing(spark, write_landing_files(landing, files), lake.root)
    stored_files = list_parquet_files(f"{lake.bronze}/stores_raw.parquet/table_part=1")
    second_report = ingest_landing(spark, str(landing), lake.root)

    expected = dict.fromkeys(files, ("empty", 0))
    expected |= {
        "day_1/staff.csv": ("unmatched", 0),
        "day_1/stores_plain.csv.gz": ("error", 0),
    }
    assert get_file_statuses(first_report) == expected | {
        "day_1/stores.csv": ("loaded", 1)
    }
    assert get_file_statuses(second_report) == expected | {
        "day_1/stores.csv": ("already_loaded", 0)
    }
    assert ("stores", "empty", 4, 0) in collect_sorted_tuples(
        summarise_ingest(first_report)
    )
    assert get_bronze_table(spark, lake.bronze, "stores").parts() == [1]
    assert stored_files <= list_parquet_files(lake.bronze)
    assert collect_sorted_tuples(
        read_bronze_stores(spark, lake).drop("ingestion_ts")
    ) == [("S1", "West", "day_1/stores.csv", "stores.csv", "day_1", "stores")]


def test_each_file_is_parsed_with_its_own_header(spark, landing, lake):
    files = {
        "stores_a.csv": (
            "store_id,city,region\nA1,Ayr,West\nA2,Ayr\n\n  \nA3,,East,surplus\n#A4, padded ,\n"
        ),
        "stores_b.csv": "\ufeffREGION,STORE_ID\r\nNorth,B1\r\n\r\nREGION,STORE_ID\r\n",
        "stores_c.csv": (
            '\n \n"store_id","city","floor.area"\n"C1","Ayr, \\"Old\\" Town",""\nC2,a\\b,7'
        ),
    }
    ingest_landing(spark, write_landing_files(landing, files), lake.root)
    assert collect_sorted_tuples(
        read_bronze_stores(spark, lake), "store_id", "city", "region", "`floor.area`"
    ) == [
        ("#A4", " padded ", None, None),
        ("A1", "Ayr", "West", None),
        ("A2", "Ayr", None, None),
        ("A3", None, "East", None),
        ("B1", None, "North", None),
        ("C1", 'Ayr, "Old" Town', None, None),
        ("C2", "a\\b", None, "7"),
        ("STORE_ID", None, "REGION", None),
    ]


def test_strips_only_final_carriage_return(spark, landing, lake):
    lines = [
        "store_id,city\r",
        'S1,"a\rb"',
        "S2,a\rb\r",
        'S3,"a\r"\r',
        "S4,a\r\r",
        "S5\r,\r",
        "\0S6,\0",
    ]
    ingest_landing(
        spark, write_landing_files(landing, {"stores.csv": "\n".join(lines)}), lake.root
    )
    assert dict(
        collect_sorted_tuples(read_bronze_stores(spark, lake), "store_id", "city")
    ) == {
        **{"S1": "a\rb", "S2": "a\rb", "S3": "a\r", "S4": "a\r"},
        **{"S5\r": None, "\0S6": "\0"},
    }
    assert collect_sorted_tuples(
        check_layout(spark, str(landing)), "data_lines", "short_lines"
    ) == [(6, 0)]


def test_loads_each_spark_codec_and_rejects_truncated_files(
    spark, tmp_path, landing, lake
):
    text = "\n".join(["store_id", *(f"S{i}" for i in range(200_000))])
    valid_files = {}
    for codec in ("gzip", "bzip2", "deflate", "lz4", "snappy"):
        spark.createDataFrame([(text,)]).coalesce(1).write.text(
            str(tmp_path / codec), codec
        )
        [file] = (tmp_path / codec).glob("part-*")
        valid_files[f"stores{file.suffix}"] = file.read_bytes()
    truncated_files = {
        f"cut/{name}": data[: len(data) * 9 // 10] for name, data in valid_files.items()
    }
    report = ingest_landing(
        spark, write_landing_files(landing, valid_files | truncated_files), lake.root
    )
    expected = dict.fromkeys(valid_files, ("loaded", 200_000)) | dict.fromkeys(
        truncated_files, ("error", 0)
    )
    assert get_file_statuses(report) == expected


def test_corrupt_files_do_not_trigger_reload_of_committed_files(
    spark, landing, lake, monkeypatch
):
    truncated = gzip.compress(b"store_id\n" + b"S1234567890123456789\n" * 120_000)[:-20]
    files = {f"stores_{i}.csv": SINGLE_STORE_CSV for i in range(6)}
    files |= {"stores_6.gz": truncated, "stores_7.gz": truncated}
    attempts, original_append = [], Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, df: attempts.append(df.inputFiles())
        or original_append(table, df),
    )
    three_file_batches = LoadOptions(bytes_per_load=3 * len(SINGLE_STORE_CSV))
    for options, expected_attempts in [(LoadOptions(), 2), (three_file_batches, 1)]:
        attempts.clear()
        report = ingest_landing(
            spark,
            write_landing_files(landing, files),
            f"{lake.root}{expected_attempts}",
            options=options,
        )
        assert report.filter("status = 'loaded'").count() == 6
        assert sum("stores_0" in str(paths) for paths in attempts) == expected_attempts


def test_backslash_escapes_only_quotes(spark, landing, lake):
    files = {"stores.csv": 'store_id,city\nS1,"a\\b"\nS2,"a\\\\b"\nS3,a\\\\b'}
    ingest_landing(spark, write_landing_files(landing, files), lake.root)
    cities = collect_sorted_tuples(read_bronze_stores(spark, lake), "store_id", "city")
    assert cities == [("S1", "a\\b"), ("S2", "a\\\\b"), ("S3", "a\\\\b")]


def test_preserves_columns_with_blank_duplicate_or_reserved_names(spark, landing, lake):
    files = {
        "stores.csv": "store_id,,Store_ID,entity_name,table_part,_metadata\n1,2,3,4,5,6"
    }
    ingest_landing(spark, write_landing_files(landing, files), lake.root)
    row = read_bronze_stores(spark, lake).first()
    assert row[:6] == ("1", "2", "3", "4", "5", "6") and row.entity_name == "stores"


def test_loads_special_file_names_and_compressed_files(spark, landing, lake):
    names = ["a b+c 100%25.csv", "[1]{2}*?.csv", "ü,é#.txt", "10:30.csv", "x._COPYING_"]
    files = {f"day_1/stores {name}": SINGLE_STORE_CSV for name in names}
    files |= dict.fromkeys(
        ["_stores.csv", ".stores", "_old/stores.csv"], SINGLE_STORE_CSV
    )
    files |= dict.fromkeys(
        ["day=2/stores.csv", "day=3/hour=1/stores.csv"], SINGLE_STORE_CSV
    )
    files |= {"stores.csv.bz2": bz2.compress(SINGLE_STORE_CSV.encode())}
    files |= dict.fromkeys(
        ["stores.csv.gz", "_stores.GZ"], gzip.compress(SINGLE_STORE_CSV.encode())
    )
    report = ingest_landing(spark, write_landing_files(landing, files), lake.root)
    assert get_file_statuses(report) == dict.fromkeys(files, ("loaded", 1))
    actual = collect_sorted_tuples(
        read_bronze_stores(spark, lake), "source_file_path", "region"
    )
    assert actual == sorted((path, "West") for path in files)


def test_large_file_is_split_across_tasks(spark, configure, landing, lake):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    lines = ["region,store_id", *(f"West,S{i}" for i in range(3000))]
    ingest_landing(
        spark, write_landing_files(landing, {"stores.csv": "\n".join(lines)}), lake.root
    )
    assert collect_sorted_tuples(read_bronze_stores(spark, lake), "store_id") == sorted(
        (f"S{i}",) for i in range(3000)
    )
    assert len(read_bronze_stores(spark, lake).inputFiles()) > 4


def test_loaded_files_are_tracked_by_path(spark, landing, lake):
    write_landing_files(landing, {"stores.csv": SINGLE_STORE_CSV, "stores.gz": "junk"})
    ingest_landing(spark, str(landing), lake.root)
    changed_files = {
        "stores.csv": "store_id\nEDITED",
        "stores copy.csv": SINGLE_STORE_CSV,
        "stores.gz": gzip.compress(b"store_id\nREPAIRED"),
    }
    ingest_landing(spark, write_landing_files(landing, changed_files), lake.root)
    assert collect_sorted_tuples(read_bronze_stores(spark, lake), "store_id") == [
        ("REPAIRED",),
        ("S1",),
        ("S1",),
    ]


def test_ingestion_timestamps_increase_in_arrival_order(
    spark, configure, tmp_path, landing, lake
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    import_bronze(
        spark, write_bronze(tmp_path / "export", stores=[(40_000, "S0")]), lake.root
    )
    write_landing_files(
        landing,
        {"day_9/stores.csv": SINGLE_STORE_CSV, "day_10/stores_b.csv": SINGLE_STORE_CSV},
    )
    write_landing_files(landing, {"day_10/stores_a.csv": SINGLE_STORE_CSV}, arrived=1)
    ingest_landing(
        spark, str(landing), lake.root, options=LoadOptions(files_per_load=2)
    )
    timestamps, paths = zip(
        *collect_sorted_tuples(
            read_bronze_stores(spark, lake), "ingestion_ts", "source_file_path"
        )
    )
    assert paths[1:] == (
        "day_9/stores.csv",
        "day_10/stores_a.csv",
        "day_10/stores_b.csv",
    )
    assert len(set(timestamps)) == 4 and timestamps[0] == ingestion_timestamp(40_000)
    assert ("ingestion_ts", "timestamp_ntz") in read_bronze_stores(spark, lake).dtypes


def test_interrupted_load_resumes_without_data_loss_or_duplicates(spark, landing, lake):
    paths = [
        f"day_{day}/{name}.csv" for day in (1, 2) for name in ("stores", "products")
    ]
    files = dict.fromkeys(paths, "id\n1\n1")
    write_landing_files(landing, files)
    options = LoadOptions(files_per_load=3)
    crash_hook = crash_after("bronze.load")
    with pytest.raises(SimulatedCrash):
        ingest_landing(
            spark, str(landing), lake.root, options=options, on_stored=crash_hook
        )
    assert loaded_files(spark, lake.bronze).count() == 3
    ingest_landing(spark, str(landing), lake.root)
    actual = collect_sorted_tuples(
        loaded_files(spark, lake.bronze), "source_file_path", "row_count", "load_times"
    )
    assert actual == sorted((path, 2, 1) for path in files)


def test_truncated_file_is_not_partially_loaded(spark, configure, landing, lake):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    compressed = gzip.compress(
        "\n".join(["store_id", *map(str, range(200_000))]).encode()
    )
    write_landing_files(
        landing, {"stores.csv": SINGLE_STORE_CSV, "stores.csv.gz": compressed}
    )

    def truncate_file(_step):
        (landing / "stores.csv.gz").write_bytes(compressed[: len(compressed) // 2])

    options = LoadOptions(files_per_load=1)
    report = ingest_landing(
        spark, str(landing), lake.root, options=options, on_stored=truncate_file
    )
    assert get_file_statuses(report) == {
        "stores.csv": ("loaded", 1),
        "stores.csv.gz": ("error", 0),
    }


def test_file_corrupted_during_load_does_not_affect_other_files(spark, landing, lake):
    files = dict.fromkeys(
        ["stores_1.csv", "stores_2.csv", "stores_3.csv"], SINGLE_STORE_CSV
    )
    write_landing_files(
        landing, files | {"stores 4.csv.gz": gzip.compress(SINGLE_STORE_CSV.encode())}
    )

    def corrupt_last_file(_step):
        (landing / "stores 4.csv.gz").write_bytes(b"no longer compressed")

    options = LoadOptions(files_per_load=2)
    report = ingest_landing(
        spark, str(landing), lake.root, options=options, on_stored=corrupt_last_file
    )
    expected = dict.fromkeys(files, ("loaded", 1)) | {"stores 4.csv.gz": ("error", 0)}
    assert get_file_statuses(report) == expected


def test_fail_fast_raises_on_unreadable_file(spark, landing, lake):
    write_landing_files(landing, {"stores.gz": "junk"})
    with pytest.raises(UnreadableFileError, match="stores.gz"):
        ingest_landing(
            spark, str(landing), lake.root, options=LoadOptions(fail_fast=True)
        )


def test_landing_directory_may_be_empty_but_must_exist(spark, landing, lake):
    with pytest.raises(FileNotFoundError):
        ingest_landing(spark, str(landing), lake.root)
    assert ingest_landing(spark, write_landing_files(landing, {}), lake.root).isEmpty()


def test_entity_rules_route_files_to_tables(spark, landing, lake):
    write_landing_files(
        landing, {"staff.csv": "badge\nB1", "stores.csv": SINGLE_STORE_CSV}
    )
    ingest_landing(
        spark, str(landing), lake.root, rules=[EntityRule("staff", "employees")]
    )
    assert collect_sorted_tuples(
        get_bronze_table(spark, lake.bronze, "employees").read(), "badge"
    ) == [("B1",)]
    assert not get_bronze_table(spark, lake.bronze, "stores").exists()


def test_job_count_does_not_grow_with_files_or_headers(spark, tmp_path):
    def count_ingest_jobs(file_count):
        files = {
            f"stores_{i}.csv": f"column_{i},store_id\nx,S{i}" for i in range(file_count)
        }
        run_dir = tmp_path / str(file_count)
        job_group = f"{tmp_path}-{file_count}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        ingest_landing(
            spark,
            write_landing_files(run_dir / "landing", files),
            str(run_dir / "lake"),
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_ingest_jobs(30) <= count_ingest_jobs(2) + 1


def test_imported_tables_support_schema_evolution_and_are_not_reloaded(
    spark, tmp_path, landing, lake
):
    export_dir = write_bronze(
        tmp_path / "export", stores=[(1, "S0", "Hall", None, "Æ")]
    )
    for _ in range(2):
        import_bronze(spark, export_dir, lake.root)
    files = {
        "lake/landing/day_1/stores.csv": SINGLE_STORE_CSV,
        "stores.csv": "Floors,REGION\n12,West",
    }
    ingest_landing(spark, write_landing_files(landing, files), lake.root)
    assert collect_sorted_tuples(
        profile_column_completeness(spark, lake.bronze, export_dir).filter(
            "entity_name = 'stores'"
        )
    ) == [
        ("stores", "city", False, 2, 0, 0),
        ("stores", "floors", True, 2, 1, 2),
        ("stores", "region", False, 2, 2, 5),
        ("stores", "store_id", False, 2, 1, 2),
        ("stores", "store_name", False, 2, 1, 4),
    ]


def test_dry_run_reports_statuses_without_writing(spark, landing, lake):
    ingest_landing(
        spark,
        write_landing_files(landing, {"stores_old.csv": SINGLE_STORE_CSV}),
        lake.root,
    )
    files = {
        "stores.csv": SINGLE_STORE_CSV,
        "stores.gz": "junk",
        "stores_none.csv": "a",
        "staff.csv": "",
    }
    stored_files = list_parquet_files(lake.root)
    plan = plan_ingest(spark, write_landing_files(landing, files), lake.bronze)
    assert dict(collect_sorted_tuples(plan, "file_path", "status")) == {
        "stores_old.csv": "already_loaded",
        "stores.csv": "pending",
        "stores.gz": "error",
        "stores_none.csv": "empty",
        "staff.csv": "unmatched",
    }
    assert list_parquet_files(lake.root) == stored_files


def test_preview_unions_entity_files_by_column_name(spark, landing):
    files = {
        "a/stores.csv": SINGLE_STORE_CSV,
        "b/_stores.csv": "City,STORE_ID\nAyr,S2",
        "stores.gz": "x",
    }
    write_landing_files(landing, files | {"products.csv": "product_id\nP1"})
    preview_df = preview_landing(
        spark, str(landing), "stores", options=LoadOptions(files_per_load=1)
    )
    assert collect_sorted_tuples(
        preview_df, "store_id", "region", "city", "snapshot_batch"
    ) == [
        ("S1", "West", None, "a"),
        ("S2", None, "Ayr", "b"),
    ]
    assert preview_landing(spark, str(landing), "customers").isEmpty()


def test_stale_or_corrupt_ledger_is_recovered_from_bronze(spark, landing, lake):
    for name in ("stores_1.csv", "stores_2.csv"):
        ingest_landing(
            spark, write_landing_files(landing, {name: SINGLE_STORE_CSV}), lake.root
        )
    bronze_table = get_bronze_table(spark, lake.bronze, "stores")
    ledger_table = Table(spark, f"{bronze_table.path}/_ledger", "files")
    expected = [(1, 1), (2, 1)]
    assert ledger_table.parts() == [1]
    assert (
        collect_sorted_tuples(
            FileLedger(bronze_table).read(), "table_part", "row_count"
        )
        == expected
    )

    simulate_interrupted_write(ledger_table)
    assert (
        collect_sorted_tuples(
            FileLedger(bronze_table).read(), "table_part", "row_count"
        )
        == expected
    )
    assert (
        ingest_landing(spark, str(landing), lake.root)
        .filter("rows_loaded > 0")
        .isEmpty()
    )
    assert (
        collect_sorted_tuples(ledger_table.read_with_part(), "table_part", "row_count")
        == expected
    )


def test_import_raises_on_missing_export_path(spark, tmp_path, lake):
    with pytest.raises(FileNotFoundError):
        import_bronze(spark, str(tmp_path / "typo"), lake.root)


def test_layout_check_reports_column_and_field_count_mismatches(spark, landing):
    lines = ["Region,store_id,zone,Area"]
    lines += ['a,"b,\\",c",d,e', "a,b,c,", " ", "a,b", '"a"', "a,b,c,d,"]
    files = {
        "stores.csv": "\r\n".join(lines),
        "_stores_ok.csv": "store_id,store_name,city,region\n,,,",
        "stores_none.csv": "",
        "stores.gz": "junk",
        "staff.csv": "badge\nB1",
    }
    assert collect_sorted_tuples(
        check_layout(spark, write_landing_files(landing, files)).drop("entity_name")
    ) == [
        ("_stores_ok.csv", "", "", 1, 0, 0),
        ("stores.csv", "city,store_name", "area,zone", 5, 2, 1),
        ("stores_none.csv", "city,region,store_id,store_name", "", 0, 0, 0),
    ]
