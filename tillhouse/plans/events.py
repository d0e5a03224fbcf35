"""SCD Type 2 history over an event log, where a key can change any number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import minute_index
from tillhouse.operators.history import build_history
from tillhouse.sources.tables import Table


def event_type_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's event type from the `events` table in `folder`.

    The work is partitioned by minute, so even a heavily skewed user is spread over many tasks.
    """
    events = Table(spark, folder, "events").read()
    untracked = [
        name for name in events.columns if name not in ("user_id", "ts", "event_type")
    ]
    return build_history(
        events, ["user_id"], "ts", untracked, slice_by=minute_index(col("ts"))
    )
