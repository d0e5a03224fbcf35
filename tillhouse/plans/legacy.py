"""Migrate the dimension histories of the legacy system that preceded the lake.

They are stored as `<dimension>_legacy` in the job's input folder. No silver or gold table is built
from them, so the daily run never depends on their quality.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, min_by, when

from tillhouse.entities import CUSTOMERS, DIMENSIONS, PRODUCTS, Entity
from tillhouse.functions.columns import is_distinct_from, struct_of
from tillhouse.operators.history import END, START, get_current_versions
from tillhouse.operators.history_repair import prepend_history, repair_history
from tillhouse.plans.views import open_views
from tillhouse.sources.tables import Table


def read_legacy_versions(
    spark: SparkSession, folder: str, dimension: Entity
) -> DataFrame:
    """Read a dimension's unrepaired legacy versions, selecting only the history columns."""
    versions = Table(spark, folder, f"{dimension.name}_legacy").read()
    return versions.select(*dimension.columns, START, END)


def legacy_history_repair(
    spark: SparkSession, folder: str, dimension: Entity = CUSTOMERS
) -> DataFrame:
    """Repair a legacy history (customers by default) so that a key's versions never overlap."""
    return repair_history(
        read_legacy_versions(spark, folder, dimension), [dimension.key]
    )


def full_history(
    spark: SparkSession, folder: str, dimension: Entity = PRODUCTS
) -> DataFrame:
    """Prepend the repaired legacy history (products by default) to the lake's history.

    A product's history in the lake only starts at its first load, so use this one to price older
    sales. If a key was never loaded into the lake, its last legacy version stays open.
    """
    lake_history = open_views(spark, folder).history(dimension)
    return prepend_history(
        legacy_history_repair(spark, folder, dimension), lake_history, [dimension.key]
    )


def legacy_cutover_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each key's last legacy version with its first lake version; return the mismatches.

    `finding` is `missing` if the lake has no version of the key. It is `changed` if the two
    versions differ, in which case `changed_columns` lists the differing columns. Run this before
    the legacy system is decommissioned.
    """
    views = open_views(spark, folder)
    findings = [
        _find_cutover_mismatches(
            legacy_history_repair(spark, folder, d), views.history(d), d
        )
        for d in DIMENSIONS
    ]
    return reduce(DataFrame.union, findings)


def _find_cutover_mismatches(
    legacy_history: DataFrame, lake_history: DataFrame, dimension: Entity
) -> DataFrame:
    attributes = struct_of(dimension.attributes)
    last_legacy_df = get_current_versions(legacy_history).select(
        dimension.key, attributes.alias("old")
    )
    first_lake_df = lake_history.groupBy(dimension.key).agg(
        min_by(attributes, START).alias("new")
    )
    changed_columns = [
        when(is_distinct_from(f"old.{name}", f"new.{name}"), name)
        for name in dimension.attributes
    ]
    exists_in_lake = isnotnull("new")
    return (
        last_legacy_df.join(first_lake_df, dimension.key, "left")
        .filter(is_distinct_from("old", "new"))
        .select(
            lit(dimension.name).alias("entity_name"),
            col(dimension.key).alias("record_id"),
            when(exists_in_lake, "changed").otherwise("missing").alias("finding"),
            when(exists_in_lake, concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )
