"""Silver to gold: current dimensions, the sales fact table and the two daily rankings."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillhouse.entities import DIMENSIONS, PRODUCTS, STORES
from tillhouse.lake import SilverDimension, get_latest_transactions_table
from tillhouse.operators.summaries import IS_ROW, union_and_group_by_name
from tillhouse.plans import marts
from tillhouse.session import run_concurrently, log_stored
from tillhouse.sources.scratch import materialize, temporary_folder
from tillhouse.sources.tables import Table, store

MARTS = ("sales", "region_highest_sales", "payment_preference")

# Checkpoint holding the silver input fingerprint between the sales write and the rankings write.
_RANKINGS_PENDING = "awaits_rankings"


def refresh_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    on_stored: Callable[[str], None] = log_stored,
) -> None:
    """Overwrite the three current dimensions in silver and the three marts in gold.

    Sales use the current price and region, so a dimension change restates all past days and the
    marts must be rebuilt. An interrupted run can safely be rerun. If it had already written the
    sales table and the silver inputs have not changed since, that write is skipped.
    """
    reads = [
        SilverDimension(spark, silver_path, dimension).history.current
        for dimension in DIMENSIONS
    ]
    reads.append(get_latest_transactions_table(spark, silver_path).table.read)
    *current_versions, transactions = run_concurrently(spark, reads)
    current = dict(zip(DIMENSIONS, current_versions))

    sales = Table(spark, gold_path, "sales")
    inputs = [transactions, current[PRODUCTS], current[STORES]]
    fingerprint = _fingerprint(inputs)
    if (
        sales.read_note(_RANKINGS_PENDING) == fingerprint
        and sales.exists()
        and not sales.is_damaged()
    ):
        jobs = [sales.read]
    else:
        jobs = [partial(store, marts.price_sales(*inputs), gold_path, "sales")]
    jobs += [
        partial(store, df, silver_path, f"{d.name}_current")
        for d, df in current.items()
    ]
    stored_sales = run_concurrently(spark, jobs)[0]
    sales.write_note(_RANKINGS_PENDING, fingerprint)
    on_stored("gold.sales")
    refresh_rankings(stored_sales, gold_path)
    sales.write_note(_RANKINGS_PENDING, "")
    on_stored("gold.rankings")


def _fingerprint(inputs: Iterable[DataFrame]) -> str:
    """Hash the input file paths to detect data changes. Every write generates new file names."""
    files = sorted(file for df in inputs for file in df.inputFiles())
    return sha256("\n".join(files).encode()).hexdigest()


def refresh_rankings(sales: DataFrame, gold_path: str) -> None:
    """Overwrite `region_highest_sales` and `payment_preference` in a single pass over `sales`."""
    spark = sales.sparkSession
    with temporary_folder(spark) as scratch_dir:
        by_method = materialize(marts.payment_totals(sales), scratch_dir)
        by_region = marts.region_totals(by_method, "total_sales")
        rankings = {
            "region_highest_sales": marts.top_region_per_day(by_region),
            "payment_preference": marts.top_payment_per_region(by_method),
        }
        run_concurrently(
            spark,
            [partial(store, df, gold_path, name) for name, df in rankings.items()],
        )


def describe_gold(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Return the row count, null region count and total amount of each `refresh_gold` table."""
    tables = [
        Table(spark, silver_path, f"{dimension.name}_current")
        for dimension in DIMENSIONS
    ]
    tables += [Table(spark, gold_path, name) for name in MARTS]
    dfs_by_table = dict(
        zip([t.name for t in tables], run_concurrently(spark, [t.read for t in tables]))
    )
    tables_with_region = [
        name for name, df in dfs_by_table.items() if "region" in df.columns
    ]
    null_region_count = count(IS_ROW) - count("region")
    projected = {
        name: _select_region_and_amount(df) for name, df in dfs_by_table.items()
    }
    return union_and_group_by_name(projected, "table_name").agg(
        count(IS_ROW).alias("row_count"),
        when(col("table_name").isin(tables_with_region), null_region_count).alias(
            "null_region_rows"
        ),
        F.sum("amount").alias("amount"),
    )


def _select_region_and_amount(df: DataFrame) -> DataFrame:
    def find_column_or_null(*names: str) -> str:
        return next((name for name in names if name in df.columns), "NULL")

    region = find_column_or_null("region")
    amount = find_column_or_null("net_sales_amount", "total_sales")
    return df.selectExpr(f"string({region}) AS region", f"double({amount}) AS amount")
