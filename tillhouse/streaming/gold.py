"""Stream priced sales and the daily top region directly from bronze transactions.

Both streams join to the `products` and `stores` they were started with (one row per join key).
Unlike the daily rebuild, they don't restate earlier sales when a price or region changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import INGESTION_TS, TRANSACTIONS
from tillhouse.lake import get_latest_transactions_table
from tillhouse.plans.marts import price_sales, region_totals, top_region_per_day
from tillhouse.plans.views import Views
from tillhouse.sources.tables import PARTITION_COLUMN, Table
from tillhouse.streaming.runner import (
    FILES_PER_BATCH,
    for_each_typed_batch,
    run_available_now,
    read_typed_stream,
)

_AGGREGATED_UP_TO = "summed_up_to"
_TOTALS_SCHEMA = "sale_date date, region string, net_sales_amount double"


def stream_sales_feed(
    spark: SparkSession,
    bronze: str,
    products: DataFrame,
    stores: DataFrame,
    gold: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Price every ingested transaction, append it to `sales_feed`, and return that table.

    Duplicates and corrections are kept as separate rows. Spark's file sink writes each row
    exactly once.
    """
    feed_table = Table(spark, gold, "sales_feed")
    transactions_df = read_typed_stream(spark, bronze, TRANSACTIONS, files_per_batch)
    priced_df = price_sales(transactions_df, products, stores, INGESTION_TS)
    if not priced_df.isStreaming:
        return priced_df
    writer = priced_df.writeStream.format("parquet").option("path", feed_table.path)
    run_available_now(writer, gold, feed_table.name)
    return feed_table.read(schema=priced_df.schema)


def stream_top_region(
    spark: SparkSession,
    bronze: str,
    products: DataFrame,
    stores: DataFrame,
    gold: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update `live_top_region` with each day's top region by sales, and return that table.

    Each micro-batch is upserted into `live_sales`. The affected partitions are then re-aggregated
    into `live_region_totals`, which feeds the ranking. Re-aggregating instead of applying deltas
    retracts corrected amounts exactly and avoids double counting on replay.
    """
    live_sales = get_latest_transactions_table(spark, gold, "live_sales")
    totals_table = Table(spark, gold, "live_region_totals")
    ranking_table = Table(spark, gold, "live_top_region")

    def enrich_transactions(transactions_df: DataFrame) -> DataFrame:
        # Source columns come first because ties are broken by comparing columns left to right.
        priced_df = price_sales(transactions_df, products, stores, INGESTION_TS)
        return priced_df.select(
            *TRANSACTIONS.columns, INGESTION_TS, "region", "net_sales_amount"
        )

    def aggregate_sales(sales_df: DataFrame) -> DataFrame:
        grouped = sales_df.groupBy("sale_date", "region", PARTITION_COLUMN)
        return grouped.agg(F.sum("net_sales_amount").alias("total_sales"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        live_sales.upsert(batch_df, enrich=enrich_transactions)
        # Derive stale partitions from persisted state so a replay recovers from a failure here.
        all_parts = live_sales.table.parts()
        high_water_mark = int(totals_table.read_note(_AGGREGATED_UP_TO) or -1)
        stale_parts = {part for part in all_parts if part > high_water_mark}
        stale_parts |= {
            s.older for s in live_sales.table.supersessions() if s.newer in stale_parts
        }
        totals_df = aggregate_sales(
            live_sales.table.read_with_part(stale_parts, _TOTALS_SCHEMA)
        )
        totals_table.replace_parts(totals_df, stale_parts)
        totals_table.write_note(_AGGREGATED_UP_TO, str(max(all_parts)))
        region_totals_df = region_totals(
            totals_table.read(schema=totals_df.schema), "total_sales"
        )
        ranking_table.replace(top_region_per_day(region_totals_df))

    if live_sales.table.is_damaged() or totals_table.is_damaged():
        live_sales.rebuild(
            enrich_transactions(Views(spark, bronze).typed(TRANSACTIONS))
        )
        totals_table.replace(aggregate_sales(live_sales.table.read_with_part()))
    for_each_typed_batch(
        spark,
        bronze,
        TRANSACTIONS,
        files_per_batch,
        process_batch,
        gold,
        ranking_table.name,
        [INGESTION_TS],
    )
    return ranking_table.read()
