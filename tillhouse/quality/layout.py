"""Validate landing files before ingestion silently pads rows, truncates them or adds columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    sort_array,
    transform,
    when,
)

from tillhouse.entities import ENTITIES, RETAIL_RULES, Entity, EntityRule
from tillhouse.sources.csv_files import field_count, read_lines
from tillhouse.sources.landing import Landing, paginate_by_arrival, with_routing
from tillhouse.sources.scratch import materialize, scratch_folder
from tillhouse.sources.tables import empty_dataframe

_LINE_COUNTS_SCHEMA = (
    "file_path string, data_lines bigint, short_lines bigint, long_lines bigint"
)


def check_layout(
    spark: SparkSession,
    landing: str,
    rules: Sequence[EntityRule] = RETAIL_RULES,
    entities: Sequence[Entity] = ENTITIES,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row of layout checks per readable file routed to an entity, without ingesting it.

    `missing_columns` are required by the entity but absent from the header; `extra_columns` are the
    reverse. `short_lines` and `long_lines` count the `data_lines` with fewer and with more fields
    than the header. Header names are compared after lower-casing and applying the load's `renames`.
    """
    folder = Landing(spark, landing)
    scratch = scratch_folder(spark)
    routed = with_routing(folder.list_files(), rules).filter(isnotnull("entity_name"))
    files = materialize(
        folder.with_headers(routed, lit(True)).filter(isnull("error")), scratch
    )

    line_counts = empty_dataframe(spark, _LINE_COUNTS_SCHEMA)
    for page in paginate_by_arrival(files.filter("has_rows")):
        line_counts = line_counts.union(_count_lines(folder, page, scratch))

    empty_array = array().cast("array<string>")
    header = transform(
        coalesce("header", empty_array),
        lambda name: _apply_renames(name, renames or {}),
    )
    entity_columns = [
        when(col("entity_name") == e.name, lit(e.columns)) for e in entities
    ]
    required = coalesce(*entity_columns, empty_array)
    return files.join(line_counts, "file_path", "left").select(
        "file_path",
        "entity_name",
        _join_sorted(array_except(required, header)).alias("missing_columns"),
        _join_sorted(array_except(header, required)).alias("extra_columns"),
        *[coalesce(name, lit(0)).alias(name) for name in line_counts.columns[1:]],
    )


def _count_lines(folder: Landing, files: Sequence[Row], scratch: str) -> DataFrame:
    paths = [file.file_path for file in files]
    header_widths = pa.table(
        {"file_path": paths, "width": [len(file.header) for file in files]}
    )
    lines = read_lines(folder.spark, folder.locate(paths, scratch), header_widths)
    field_count_diff = field_count(col("value")) - col("width")
    # Subtract the header from the data line count. It never counts as short or long.
    return (
        lines.select("file_path", field_count_diff.alias("surplus"))
        .groupBy("file_path")
        .agg(count("*") - 1, count_if(col("surplus") < 0), count_if(col("surplus") > 0))
    )


def _apply_renames(name: Column, renames: Mapping[str, str]) -> Column:
    lower_name = lower(name)
    new_names = [when(lower_name == old.lower(), new) for old, new in renames.items()]
    return coalesce(*new_names, lower_name)


def _join_sorted(names: Column) -> Column:
    return array_join(sort_array(names), ",")
