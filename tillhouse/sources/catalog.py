"""Register lake tables as views in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from tillhouse.functions.columns import quoted
from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.sources.tables import PARTITION_COLUMN, Table

LAYERS = ("bronze", "silver", "gold")


def register_lake(
    spark: SparkSession,
    lake: str,
    prefix: str = "",
    column_name: Callable[[str], str] = str,
) -> list[str]:
    """Create a catalog view such as `gold.sales` for every stored table, and return their names.

    Views read the current files at query time, so they only need re-registering for new tables or
    columns, such as when the sales table is first merged instead of rebuilt. `prefix` is prepended
    to database names to avoid collisions between lakes. `column_name` maps each stored column name
    to its alias in the view.
    """
    fs, views = FileSystem(spark, lake), []
    for layer in LAYERS:
        database = prefix + layer
        folder = fs.qualify(f"{lake}/{layer}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for entry in fs.names(folder, "*.parquet"):
            table = Table(spark, folder, entry.removesuffix(".parquet"))
            if table.exists():
                select_exprs = [
                    f"{quoted(c)} AS {quoted(column_name(c))}"
                    for c in table.read().columns
                ]
                spark.sql(
                    f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(table.name)}"
                    f" AS SELECT {', '.join(select_exprs)} FROM {_source(table, layer == 'bronze')}"
                )
                views.append(f"{database}.{table.name}")
    return views


def _source(table: Table, merge_schema: bool) -> str:
    """Build a FROM clause that reads the table's files and excludes superseded rows."""
    relation = f"parquet.{quoted(escape_glob(table.path))} WITH (mergeSchema = {merge_schema}) AS stored"
    pattern = table.key_list_pattern()
    if not pattern:
        return relation
    key = quoted(table.spark.read.parquet(pattern, recursiveFileLookup=True).columns[0])
    return (
        f"{relation} ANTI JOIN parquet.{quoted(pattern)} WITH (recursiveFileLookup = true) AS gone"
        f" ON stored.{key} <=> gone.{key} AND stored.{PARTITION_COLUMN} = gone.{PARTITION_COLUMN}"
    )
