"""The daily job: landing to bronze to silver to gold."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import RETAIL_RULES, EntityRule
from tillhouse.lake import Lake
from tillhouse.plans.bronze import LoadOptions, ingest_landing
from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.silver import update_silver
from tillhouse.session import log_stored


def run_medallion(
    spark: SparkSession,
    landing: str,
    lake: str,
    rules: Sequence[EntityRule] = RETAIL_RULES,
    options: LoadOptions = LoadOptions(),
    on_stored: Callable[[str], None] = log_stored,
) -> DataFrame:
    """Load the new landing files, update silver, rebuild gold, and return the ingest report.

    The same call handles the initial load, daily incremental loads and failure recovery: each
    layer determines its pending work from persisted state, not from what the previous step just
    did. A failure in any layer aborts the run; an unreadable file is only reported.

    `on_stored` is called with the name of each step once its output is committed.
    """
    layers = Lake(lake)
    report = ingest_landing(spark, landing, lake, rules, options, on_stored)
    on_stored("bronze")
    update_silver(spark, layers.bronze, layers.silver)
    on_stored("silver")
    refresh_gold(spark, layers.silver, layers.gold, on_stored)
    on_stored("gold")
    return report
