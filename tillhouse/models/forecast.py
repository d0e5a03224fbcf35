"""Forecast each region's daily net sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    isnotnull,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from tillhouse.cutoffs import HOLDOUT_START
from tillhouse.plans.marts import region_totals
from tillhouse.plans.views import open_views
from tillhouse.sources.scratch import materialize

_LEVEL_DAYS = 28
_PATTERN_DAYS = 56


def region_sales_forecast(
    spark: SparkSession, folder: str, first_day: date = HOLDOUT_START, days: int = 14
) -> DataFrame:
    """Return forecasts and actuals for `days` days from `first_day`, fitted on earlier sales only.

    Each forecast is the region's level times a day-of-week seasonal factor. Factors are estimated
    chain-wide because regional daily sales are too noisy; the level uses the region's last four
    weeks. Both are medians, which makes them robust to holidays and outliers. `baseline_sales` is
    the simple mean of those four weeks and serves as the benchmark. Days without sales count as 0.
    """
    day_offset = col("day")
    amount = coalesce("total_sales", lit(0.0))
    totals = materialize(
        region_totals(open_views(spark, folder).sales())
        .withColumn("day", datediff("sale_date", lit(first_day)))
        .filter(isnotnull("region") & day_offset.between(-_PATTERN_DAYS, days - 1))
        .select("region", "day", "total_sales")
    )
    is_recent = day_offset.between(-_LEVEL_DAYS, -1)
    calendar = explode(sequence(lit(-_LEVEL_DAYS), lit(days - 1))).alias("day")
    series = (
        totals.filter(is_recent)
        .select("region")
        .distinct()
        .select("region", calendar)
        .join(totals, ["region", "day"], "left")
        .withColumn("weekday", pmod(day_offset, 7))
        .join(
            _compute_weekday_factors(totals.filter(day_offset < 0)), "weekday", "left"
        )
    )

    region_window = Window.partitionBy("region")
    level = median(when(is_recent, try_divide(amount, "factor"))).over(region_window)
    forecast = level * col("factor")
    return series.select(
        "region",
        date_add(lit(first_day), day_offset).alias("sale_date"),
        amount.alias("actual_sales"),
        (F.sum(when(is_recent, amount)).over(region_window) / _LEVEL_DAYS).alias(
            "baseline_sales"
        ),
        when(F.abs(forecast) < float("inf"), forecast)
        .otherwise(0.0)
        .alias("forecast_sales"),
    ).filter(col("sale_date") >= first_day)


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Return each weekday's median ratio of chain-wide sales to the same week's daily mean."""
    week_window = Window.partitionBy(floor(col("day") / 7))
    relative_sales = try_divide(col("sales") * 7, F.sum("sales").over(week_window))
    return (
        history.groupBy("day")
        .agg(F.sum("total_sales").alias("sales"))
        .select(pmod("day", 7).alias("weekday"), relative_sales.alias("relative"))
        .groupBy("weekday")
        .agg(median("relative").alias("factor"))
    )
