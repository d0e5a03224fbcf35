"""Reports on source deliveries: duplicates, late arrivals and reconciliation across layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    lit,
    nullif,
    struct,
    when,
)

from tillhouse.entities import (
    DIMENSIONS,
    INGESTION_TS,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
    Entity,
)
from tillhouse.functions.dates import next_working_day
from tillhouse.functions.hashing import content_fingerprint, record_hash
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans.marts import price_sales
from tillhouse.plans.views import open_views


def redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report what deduplication removes, with one row per transaction delivered more than once.

    The verdict is `conflict` if a single load had differing rows for it, so only the tie-breaker
    chose between them; otherwise `corrected` if its typed values ever changed; else `repeated`.
    """
    key = TRANSACTIONS.key
    typed = open_views(spark, folder).typed(TRANSACTIONS)
    duplicate_keys = typed.groupBy(key).count().filter(col("count") > 1).select(key)
    state = struct(*TRANSACTIONS.attributes).alias("state")
    # Multiple distinct counts expand their input, so filter to the few duplicate keys first.
    deliveries = skew_join(typed, duplicate_keys, [key], "semi").select(
        key, state, INGESTION_TS, "source_file_path"
    )
    verdict = (
        when(
            count_distinct(INGESTION_TS, "state") > count_distinct(INGESTION_TS),
            "conflict",
        )
        .when(count_distinct("state") > 1, "corrected")
        .otherwise("repeated")
    )
    return deliveries.groupBy(key).agg(
        count("*").alias("row_count"),
        count_distinct("source_file_path").alias("file_count"),
        count_distinct("state").alias("state_count"),
        F.min(INGESTION_TS).alias("first_loaded"),
        F.max(INGESTION_TS).alias("last_loaded"),
        verdict.alias("verdict"),
    )


def copied_files(spark: SparkSession, folder: str) -> DataFrame:
    """List transaction files. For duplicates, `copy_of` is the first loaded file with those rows.

    Ingestion skips files by path, not content, so a copy is loaded again and can revert corrections
    made since the original. Files are compared by fingerprint to avoid a row-level join.
    """
    files = (
        open_views(spark, folder)
        .raw(TRANSACTIONS)
        .groupBy("source_file_path")
        .agg(
            count("*").alias("row_count"),
            F.min(INGESTION_TS).alias("loaded_at"),
            content_fingerprint(TRANSACTIONS.columns).alias("content"),
        )
    )
    content_keys = ["row_count", "content"]
    first_loaded_path = F.min(struct("loaded_at", "source_file_path"))[
        "source_file_path"
    ]
    originals = files.groupBy(*content_keys).agg(first_loaded_path.alias("original"))
    copy_of = nullif(col("original"), col("source_file_path"))
    return skew_join(files, originals, content_keys, "inner").select(
        "source_file_path", "row_count", "loaded_at", copy_of.alias("copy_of")
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile transaction row counts across bronze, silver and gold for each delivery batch.

    Dropped rows were superseded by a later delivery. Of the remaining rows, unpriced ones don't
    contribute to any total, and those without a region are ranked under the null region.
    """
    views = open_views(spark, folder)
    bronze_stats = (
        views.raw(TRANSACTIONS)
        .groupBy("snapshot_batch")
        .agg(
            count_distinct("source_file_path").alias("file_count"),
            count("*").alias("bronze_rows"),
        )
    )
    deduplicated = views.transactions(*TRANSACTIONS.attributes, "snapshot_batch")
    products = views.current(PRODUCTS, "unit_price")
    stores = views.current(STORES, "region")
    sales_stats = (
        price_sales(deduplicated, products, stores, "snapshot_batch")
        .groupBy("snapshot_batch")
        .agg(
            count("*").alias("silver_rows"),
            count_if(isnull("net_sales_amount")).alias("unpriced_rows"),
            count_if(isnull("region")).alias("no_region_rows"),
            F.sum("net_sales_amount").alias("total_sales"),
        )
    )
    batches = bronze_stats.join(sales_stats, "snapshot_batch", "left")
    return batches.fillna(0, ["silver_rows", "unpriced_rows", "no_region_rows"]).select(
        *bronze_stats.columns,
        "silver_rows",
        (col("bronze_rows") - col("silver_rows")).alias("dropped_rows"),
        "unpriced_rows",
        "no_region_rows",
        "total_sales",
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the delay between a sale and its first ingestion, per sale date.

    A sale is late if it arrives after the next working day. The delays indicate when a day's
    totals can be considered complete.
    """
    key = TRANSACTIONS.key
    typed = open_views(spark, folder).typed(TRANSACTIONS).filter(isnotnull(key))
    first_loaded = F.min(INGESTION_TS).cast("date")
    transactions = latest_per_key(
        typed.select(key, "sale_date", INGESTION_TS),
        [key],
        INGESTION_TS,
        arrival_day=first_loaded,
    )
    delay_days = datediff("arrival_day", "sale_date")
    return (
        transactions.filter(isnotnull("sale_date"))
        .groupBy("sale_date")
        .agg(
            count("*").alias("transaction_count"),
            count_if(col("arrival_day") > next_working_day("sale_date")).alias(
                "late_count"
            ),
            F.max(delay_days).alias("max_delay_days"),
            avg(delay_days).alias("mean_delay_days"),
        )
    )


def hash_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, changed and unchanged keys per dimension and load by comparing record hashes."""
    views = open_views(spark, folder)
    key_hashes = reduce(
        DataFrame.union,
        [_get_key_hashes_per_load(views.typed(d), d) for d in DIMENSIONS],
    )
    key_window = Window.partitionBy("entity_name", "record_id").orderBy(INGESTION_TS)
    has_key = isnotnull("record_id")
    curr_hash = col("state")
    prev_hash = col("earlier_state")
    return (
        key_hashes.withColumn("earlier_state", lag(curr_hash).over(key_window))
        .groupBy("entity_name", INGESTION_TS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(has_key, 0).otherwise(col("rows"))).alias("null_key_rows"),
            count_if(has_key & prev_hash.isNull()).alias("new_keys"),
            count_if(has_key & (curr_hash != prev_hash)).alias("changed_keys"),
            count_if(has_key & (curr_hash == prev_hash)).alias("unchanged_keys"),
        )
    )


def _get_key_hashes_per_load(typed: DataFrame, dimension: Entity) -> DataFrame:
    """Return one row per key and load, with the hash of the record the history table would keep."""
    return (
        typed.groupBy(dimension.key, INGESTION_TS)
        .agg(
            count("*").alias("rows"),
            F.max(struct(*dimension.attributes)).alias("winner"),
        )
        .select("*", "winner.*")
        .select(
            lit(dimension.name).alias("entity_name"),
            col(dimension.key).alias("record_id"),
            INGESTION_TS,
            "rows",
            record_hash(dimension.attributes).alias("state"),
        )
    )
