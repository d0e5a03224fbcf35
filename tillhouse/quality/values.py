"""Quality checks for malformed values, spelling variants, hot keys and column drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    struct,
    when,
)

from tillhouse.entities import (
    BRONZE_LINEAGE,
    DIMENSIONS,
    ENTITIES,
    INGESTION_TS,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
    Entity,
)
from tillhouse.functions.columns import literal_column
from tillhouse.functions.dates import month_start
from tillhouse.functions.parsing import is_malformed
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.heavy_hitters import find_heavy_hitters
from tillhouse.operators.joins import skew_join
from tillhouse.plans.views import open_views
from tillhouse.sources.tables import store


def cast_quarantine(
    spark: SparkSession, folder: str, silver: str | None = None
) -> DataFrame:
    """Write raw values that fail to cast to `quarantine`, with their record id and source file.

    Superseded and duplicate deliveries are included, as the table is meant for fixing the source.
    """
    views = open_views(spark, folder)
    failures = [
        find_malformed_values(views.raw(entity), entity)
        for entity in ENTITIES
        if set(entity.attributes.values()) != {"string"}
    ]
    return store(reduce(DataFrame.union, failures), silver, "quarantine")


def find_malformed_values(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per value in `raw` that is present but doesn't parse as its column's type."""
    failures = [
        when(
            is_malformed(col(name), data_type),
            struct(lit(name).alias("column_name"), col(name).alias("raw_value")),
        )
        for name, data_type in entity.attributes.items()
        if data_type != "string"
    ]
    return (
        raw.withColumn("_failure", explode(array(*failures)))
        .filter(isnotnull("_failure"))
        .select(
            lit(entity.name).alias("entity_name"),
            col(entity.key).alias("record_id"),
            "_failure.*",
            "source_file_path",
            INGESTION_TS,
        )
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find case and whitespace variants of payment methods, categories and regions.

    The marts match strings exactly, so `west ` and `West` split their sales and rank separately.
    Each row gives a `variant` that differs in case or surrounding whitespace, the number of current
    transactions, products or stores that use it, and the most frequent form as `usual_spelling`.
    """
    views = open_views(spark, folder)
    dfs_by_column = {
        "payment_method": views.transactions("payment_method"),
        "category": views.current(PRODUCTS, "category"),
        "region": views.current(STORES, "region"),
    }
    values = [
        df.select(lit(name).alias("column_name"), col(name).alias("variant"))
        for name, df in dfs_by_column.items()
    ]
    variant_counts = (
        reduce(DataFrame.union, values)
        .groupBy("column_name", "variant")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", lower(btrim("variant", lit(" \t\r\n"))))
    )
    mode = F.min(struct(-col("row_count"), "variant"))["variant"]
    canonical = variant_counts.groupBy("column_name", "folded").agg(
        mode.alias("usual_spelling")
    )
    return (
        skew_join(variant_counts, canonical, ["column_name", "folded"], "inner")
        .filter("variant <> usual_spelling")
        .select("column_name", "variant", "row_count", "usual_spelling")
    )


def approx_hot_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Find customers, products and stores that appear in at least `share` of raw transaction rows.

    These keys cause join skew. See `find_heavy_hitters` for the error bounds.
    """
    keys = [dimension.key for dimension in DIMENSIONS]
    return find_heavy_hitters(open_views(spark, folder).raw(TRANSACTIONS), keys, share)


def approx_bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column per load month, to show when a source starts to drift.

    Row counts, null counts and maximum lengths are exact; distinct counts are approximate.
    """
    views = open_views(spark, folder)
    return reduce(
        DataFrame.union, [_profile(views.raw(entity), entity) for entity in ENTITIES]
    )


def _profile(raw: DataFrame, entity: Entity) -> DataFrame:
    column_stats = []
    for name in raw.columns:
        if name not in BRONZE_LINEAGE:
            value = literal_column(name)
            column_stats.append(
                struct(
                    lit(name).alias("column_name"),
                    count("*").alias("row_count"),
                    count_if(value.isNull()).alias("null_count"),
                    F.max(length(value)).alias("max_length"),
                    hll_sketch_estimate(distinct_sketch(value)).alias(
                        "distinct_estimate"
                    ),
                )
            )
    by_month = raw.groupBy(month_start(INGESTION_TS).alias("load_month"))
    return by_month.agg(array(*column_stats).alias("figures")).select(
        lit(entity.name).alias("entity_name"), "load_month", inline("figures")
    )


def profile_column_completeness(
    spark: SparkSession, folder: str, baseline_folder: str
) -> DataFrame:
    """Profile each bronze column's completeness and flag those absent from an earlier snapshot.

    Run this after a load to see which columns the new files added to the tables.
    """
    current = open_views(spark, folder)
    baseline = open_views(spark, baseline_folder)
    profiles = [
        _profile_entity_completeness(current.raw(entity), baseline.raw(entity), entity)
        for entity in ENTITIES
    ]
    return reduce(DataFrame.union, profiles)


def _profile_entity_completeness(
    raw: DataFrame, baseline: DataFrame, entity: Entity
) -> DataFrame:
    baseline_columns = {name.lower() for name in baseline.columns}
    column_stats = [
        struct(
            lit(name.lower()).alias("column_name"),
            lit(name.lower() not in baseline_columns).alias("is_new"),
            count("*").alias("row_count"),
            count(literal_column(name)).alias("filled_count"),
            coalesce(F.sum(length(literal_column(name))), lit(0)).alias("total_chars"),
        )
        for name in raw.columns
        if name not in BRONZE_LINEAGE
    ]
    summary = raw.agg(array(*column_stats).alias("figures"))
    return summary.select(lit(entity.name).alias("entity_name"), inline("figures"))
