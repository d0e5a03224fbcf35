"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace as Arguments
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import DIMENSIONS, RETAIL_RULES, EntityRule
from tillhouse.lake import Lake
from tillhouse.naming import PASCAL_CASE_HEADERS, pascal_case
from tillhouse.plans.backfill import backfill_daily_sales, publish_daily_sales
from tillhouse.plans.bronze import (
    ALREADY_LOADED,
    LoadOptions,
    ingest_landing,
    log_ingest,
    plan_ingest,
    preview_landing,
    summarise_ingest,
)
from tillhouse.plans.compaction import compact_gold, compact_silver
from tillhouse.plans.erasure import find_departed_customers, erase_customers
from tillhouse.plans.gate import REQUIRED_COLUMNS, publish_or_quarantine_sales
from tillhouse.plans.gold import refresh_gold, refresh_rankings
from tillhouse.plans.medallion import run_medallion
from tillhouse.plans.migration import import_bronze
from tillhouse.plans.reload import reload_rewritten_files
from tillhouse.plans.rollback import roll_back_batch, roll_back_files
from tillhouse.plans.sales_merge import update_sales
from tillhouse.plans.silver import update_silver
from tillhouse.plans.views import open_views
from tillhouse.quality.audit import audit_lake
from tillhouse.quality.layout import check_layout
from tillhouse.reports import REPORTS, get_report_options
from tillhouse.sources.catalog import register_lake
from tillhouse.sources.tables import store
from tillhouse.streaming.landing import stream_landing
from tillhouse.streaming.silver import stream_history, stream_transactions


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest new files, update silver and rebuild gold."""
    results = run_medallion(
        spark, args.landing, args.lake, _rules(args), _build_load_options(args)
    )
    log_ingest(results, args.lake)
    return summarise_ingest(results)


def bronze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest new files into bronze."""
    results = ingest_landing(
        spark, args.landing, args.lake, _rules(args), _build_load_options(args)
    )
    log_ingest(results, args.lake)
    return summarise_ingest(results)


def silver(spark: SparkSession, args: Arguments) -> None:
    """Bring silver up to date with bronze."""
    lake = Lake(args.lake)
    update_silver(spark, lake.bronze, lake.silver, args.full_refresh, args.strict)


def gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the current dimensions and the marts."""
    lake = Lake(args.lake)
    refresh_gold(spark, lake.silver, lake.gold)


def merge_gold(spark: SparkSession, args: Arguments) -> None:
    """Merge silver changes into the sales table, tagged with a run number, and refresh rankings."""
    lake = Lake(args.lake)
    update_sales(spark, lake.silver, lake.gold, args.run)
    refresh_rankings(open_views(spark, lake.root).sales(), lake.gold)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest new files with a triggered streaming query."""
    stream_landing(
        spark,
        args.landing,
        args.lake,
        _rules(args),
        _build_load_options(args),
        args.sweep,
    )


def stream_silver(spark: SparkSession, args: Arguments) -> None:
    """Update silver with triggered streaming queries instead of the batch job."""
    lake = Lake(args.lake)
    stream_transactions(spark, lake.bronze, lake.silver)
    for dimension in DIMENSIONS:
        stream_history(spark, lake.bronze, lake.silver, dimension)


def plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the ingestion plan for files that have not been loaded yet."""
    files = plan_ingest(spark, args.landing, Lake(args.lake).bronze, _rules(args))
    return files.filter(files.status != ALREADY_LOADED).orderBy("file_path")


def preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Preview an entity's landing files as they would be ingested."""
    options = LoadOptions(renames=_get_column_renames(args))
    return preview_landing(spark, args.landing, args.entity, _rules(args), options)


def layout(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check headers and line lengths without loading."""
    files = check_layout(
        spark, args.landing, _rules(args), renames=_get_column_renames(args)
    )
    return files.orderBy("file_path")


def migrate(spark: SparkSession, args: Arguments) -> None:
    """Bootstrap a lake from exported bronze tables."""
    import_bronze(
        spark, args.export, args.lake, _get_column_renames(args), args.former_landing
    )


def withdraw(spark: SparkSession, args: Arguments) -> DataFrame:
    """Roll back a batch or individual files across all layers."""
    if args.file:
        result = roll_back_files(spark, args.lake, args.file)
    else:
        result = roll_back_batch(spark, args.lake, args.batch)
    gold(spark, args)
    return result


def reload(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload files rewritten since ingestion, replacing their rows in all layers."""
    options = LoadOptions(renames=_get_column_renames(args))
    files = reload_rewritten_files(
        spark, args.landing, args.lake, _rules(args), options, args.landing_is_erased
    )
    return files.filter(files.status != "unchanged").orderBy("file_path")


def erase(spark: SparkSession, args: Arguments) -> DataFrame:
    """Erase customers from all layers, keeping their sales without the customer reference."""
    if args.ids:
        return erase_customers(spark, args.lake, spark.read.parquet(args.ids))
    return erase_customers(
        spark, args.lake, find_departed_customers(spark, args.lake, args.absent_since)
    )


def gate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish complete sales records and quarantine incomplete ones."""
    sales = open_views(spark, args.lake).sales()
    results = publish_or_quarantine_sales(
        sales, Lake(args.lake).gold, args.require or REQUIRED_COLUMNS
    )
    return (
        results.groupBy("outcome", "last_faults")
        .count()
        .orderBy("outcome", "last_faults")
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish daily totals from the sales table."""
    publish_daily_sales(open_views(spark, args.lake).sales(), Lake(args.lake).gold)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute the published totals for a date range."""
    sales = open_views(spark, args.lake).sales()
    backfill_daily_sales(sales, Lake(args.lake).gold, args.first_day, args.last_day)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Drop superseded rows and compact small files into larger ones sorted by key."""
    compact_silver(spark, Lake(args.lake).silver)
    compact_gold(spark, Lake(args.lake).gold)


def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check that silver and the sales table match a full rebuild from bronze."""
    return audit_lake(spark, args.lake).orderBy("table_name")


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a query over tables such as gold.sales."""
    register_lake(
        spark, args.lake, column_name=pascal_case if args.pascal_case else str
    )
    return spark.sql(args.query)


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report, a check or a model."""
    job = REPORTS[args.name]
    df = job(
        spark,
        args.lake,
        **{name: getattr(args, name) for name in get_report_options(job)},
    )
    return store(df, args.store_in, args.name) if args.store_in else df


def _rules(args: Arguments) -> Sequence[EntityRule]:
    return args.rule or RETAIL_RULES


def _get_column_renames(args: Arguments) -> Mapping[str, str]:
    return PASCAL_CASE_HEADERS if args.pascal_case else {}


def _build_load_options(args: Arguments) -> LoadOptions:
    return LoadOptions(renames=_get_column_renames(args), fail_fast=args.fail_fast)
