from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    simulate_interrupted_write,
    list_parquet_files,
    with_task_failures,
    with_transient_task_failures,
    collect_sorted_tuples,
)
from tillhouse.sources.catalog import register_lake
from tillhouse.sources.scratch import materialize, scratch_root, temporary_folder
from tillhouse.sources.tables import PARTITION_COLUMN, CorruptTableError, Table, store


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a [layer] 100%"), "things")


def create_partitioned_df(spark, *partitions):
    return spark.createDataFrame(
        [(partition * 10, partition) for partition in partitions],
        f"value int, {PARTITION_COLUMN} int",
    )


def test_replace_overwrites_rows_and_schema(spark, table):
    assert not table.exists()
    table.replace(create_partitioned_df(spark, 1, 2))
    stored_df = store(
        spark.createDataFrame([("x",)], "name string"), table.folder, table.name
    )
    assert (
        collect_sorted_tuples(stored_df)
        == collect_sorted_tuples(table.read())
        == [("x",)]
    )
    assert table.parts() == []


def test_replace_drops_old_partitions_in_dynamic_overwrite_mode(
    spark, configure, table
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.replace(create_partitioned_df(spark, 1, 2))
    table.replace(create_partitioned_df(spark, 2))
    assert table.parts() == [2]


def test_failed_replace_leaves_rows_and_files_unchanged(spark, table):
    table.replace(create_partitioned_df(spark, 1, 2))
    files = list_parquet_files(table.folder)
    with pytest.raises(Exception, match="task failed on purpose"):
        table.replace(spark.range(4).union(with_task_failures(spark.range(1))))
    assert (
        collect_sorted_tuples(table.read()) == [(10,), (20,)]
        and list_parquet_files(table.folder) == files
    )


def test_replace_can_read_from_target_table(spark, table):
    table.replace(create_partitioned_df(spark, 1, 2))
    table.replace(table.read().select(F.sum("value")))
    assert collect_sorted_tuples(table.read()) == [(30,)]


def test_superseded_rows_are_hidden_from_every_reader(spark, lake):
    table = Table(spark, lake.silver, "things")
    table.replace(
        create_partitioned_df(spark, 1, 2).withColumn("name", lit("old")), key="value"
    )
    register_lake(spark, lake.root, prefix="keyed_")
    assert spark.table("keyed_silver.things").count() == 2
    table.supersede(
        create_partitioned_df(spark, 1),
        spark.createDataFrame([(10, "new")], "value int, name string"),
    )
    assert collect_sorted_tuples(table.read()) == [(10, "new"), (20, "old")]
    assert collect_sorted_tuples(
        spark.table("keyed_silver.things")
    ) == collect_sorted_tuples(table.read())
    assert collect_sorted_tuples(table.read([1, 2], "name string")) == [("old",)]
    with pytest.raises(ValueError, match="superseded"):
        table.replace_parts(table.read_with_part([1]), [1])


def test_append_matches_columns_by_name_and_evolves_schema(spark, table):
    table.append(spark.createDataFrame([("a1", "b1")], "a string, b string"))
    table.append(spark.createDataFrame([("c2", "a2")], "`c.d` string, A string"))
    table.append(spark.createDataFrame([("b3",)], "b string"))
    assert table.read().columns == ["a", "b", "c.d"]
    assert collect_sorted_tuples(table.read()) == [
        (None, "b3", None),
        ("a1", "b1", None),
        ("a2", None, "c2"),
    ]
    assert collect_sorted_tuples(table.read([2]), "a") == [("a2",)]


def test_failed_append_leaves_no_partial_output(spark, table):
    with pytest.raises(Exception, match="task failed on purpose"):
        table.append(with_task_failures(spark.range(8)))
    assert not table.exists() and not list_parquet_files(table.path)


def test_append_with_task_retries_writes_each_row_once(spark, table):
    table.append(with_transient_task_failures(spark.range(6, numPartitions=2)))
    assert collect_sorted_tuples(table.read()) == [(i,) for i in range(6)]


def test_partitions_can_be_rewritten_in_place_and_emptied(spark, table):
    table.replace(create_partitioned_df(spark, 1, 2, 3))
    updated_df = (
        table.read_with_part([1, 2])
        .filter("value = 10")
        .withColumn("value", col("value") + 1)
    )
    table.replace_parts(updated_df, [1, 2])
    assert collect_sorted_tuples(table.read_with_part()) == [(11, 1), (30, 3)]


def test_put_part_overwrites_existing_partition(spark, table):
    for value, partition in [(1, 5), (2, 7), (3, 7)]:
        table.put_part(spark.range(value, value + 1), partition)
    assert collect_sorted_tuples(table.read_with_part()) == [(1, 5), (3, 7)]


def test_empty_partitioned_table_preserves_schema(spark, table):
    table.replace(create_partitioned_df(spark))
    assert table.read().columns == ["value"] and table.read().isEmpty()


def test_failed_job_leaves_partitions_usable(spark, table):
    table.replace(create_partitioned_df(spark, 1, 2))
    with pytest.raises(Exception, match="task failed on purpose"):
        table.replace_parts(with_task_failures(table.read_with_part([1])), [1])
    assert table.is_mergeable() and collect_sorted_tuples(table.read()) == [
        (10,),
        (20,),
    ]


def test_interrupted_partition_swap_is_detected(spark, table):
    table.replace(create_partitioned_df(spark, 1, 2))
    with pytest.raises(Exception, match="task failed on purpose"):
        table.replace_parts(
            with_task_failures(create_partitioned_df(spark, 1, 2)), [1, 2]
        )
    # Simulate an application crash after only one of the two partitions was swapped in.
    create_partitioned_df(spark, 7).drop(PARTITION_COLUMN).write.parquet(
        f"{table.path}/{PARTITION_COLUMN}=1", mode="overwrite"
    )
    with pytest.raises(CorruptTableError):
        table.read()


def test_replace_repairs_corrupt_table(spark, table):
    simulate_interrupted_write(table)
    assert table.is_damaged()
    table.replace(create_partitioned_df(spark, 1))
    assert table.is_mergeable()


def test_unpartitioned_table_rejects_incremental_writes(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError):
        table.append(spark.range(1))
    with pytest.raises(ValueError):
        table.replace_parts(create_partitioned_df(spark, 1), [1])


def test_catalog_views_include_new_columns_and_appended_rows(spark, lake):
    raw_table = Table(spark, lake.bronze, "things_raw")
    raw_table.append(spark.createDataFrame([("a1",)], "a string"))
    raw_table.append(spark.createDataFrame([("b2",)], "b string"))
    assert register_lake(spark, lake.root, prefix="trial_") == [
        "trial_bronze.things_raw"
    ]
    raw_table.append(spark.createDataFrame([("a3",)], "a string"))
    view = spark.table("trial_bronze.things_raw")
    assert collect_sorted_tuples(view) == [(None, "b2"), ("a1", None), ("a3", None)]


def mock_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_root_uses_shared_checkpoint_dir_on_cluster():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(mock_cluster_session({}))


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark) as folder:
        assert materialize(spark.range(3), folder).count() == 3
    local_path = Path(folder.removeprefix("file:"))
    assert local_path.parent.exists() and not local_path.exists()
