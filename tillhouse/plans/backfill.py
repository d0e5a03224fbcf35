"""Publish daily sales totals and backfill them over a date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import year_month, year_month_range
from tillhouse.plans.marts import region_totals
from tillhouse.sources.tables import PARTITION_COLUMN, Table

DAILY_TOTALS = "daily_region_sales"


def publish_daily_sales(sales: DataFrame, gold_path: str) -> None:
    """Overwrite the daily totals table with net sales per day and region from `sales`."""
    Table(sales.sparkSession, gold_path, DAILY_TOTALS).replace(
        _compute_daily_totals(sales, backfilled=False)
    )


def backfill_daily_sales(
    sales: DataFrame, gold_path: str, start_date: date, end_date: date
) -> DataFrame:
    """Recompute the totals from `start_date` to `end_date` inclusive and return the updated table.

    Rows in the range are flagged `backfilled`, and any day and region that no longer has sales is
    removed. All other days keep their published totals; months outside the range are not read.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    months = year_month_range(start_date, end_date)
    in_range = col("sale_date").between(start_date, end_date)

    table = Table(sales.sparkSession, gold_path, DAILY_TOTALS)
    recomputed = _compute_daily_totals(sales.filter(in_range), backfilled=True)
    unchanged = table.read_with_part(months, recomputed.schema).filter(~in_range)
    table.replace_parts(unchanged.unionByName(recomputed), months)
    return table.read(schema=recomputed.schema)


def _compute_daily_totals(sales: DataFrame, backfilled: bool) -> DataFrame:
    metadata_columns = {
        "backfilled": lit(backfilled),
        PARTITION_COLUMN: year_month("sale_date"),
    }
    return region_totals(sales).withColumns(metadata_columns)
