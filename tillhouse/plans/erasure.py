"""Erase customers from every layer, retaining their sales with a null customer ID."""

from __future__ import annotations

import string
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    translate,
    trim,
    when,
)

from tillhouse.entities import CUSTOMERS, INGESTION_TS, TRANSACTIONS
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.lake import (
    Lake,
    SilverDimension,
    read_bronze,
    get_bronze_table,
    ensure_not_streamed,
)
from tillhouse.operators.joins import broadcast_if_small, skew_join
from tillhouse.operators.summaries import IS_ROW, union_and_group_by_name
from tillhouse.plans.gate import PUBLISHED, QUARANTINED
from tillhouse.session import run_concurrently
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.ledger import FileLedger
from tillhouse.sources.scratch import materialize, temporary_folder
from tillhouse.sources.tables import Table, distinct_partitions

_PERSON, _ERASED = "_person", "_erased"

# Empty marker file in bronze that records an erasure without identifying the customers.
_ERASURE_MARKER = "_customers_erased"


class ErasedLakeError(RuntimeError):
    """Raised when a job would restore erased customers from the landing folder."""


def ensure_not_erased(spark: SparkSession, lake: Lake) -> None:
    """Raise if customers were erased from the lake, since landing files may still contain them."""
    if FileSystem(spark, lake.root).exists(f"{lake.bronze}/{_ERASURE_MARKER}"):
        raise ErasedLakeError(
            f"customers were erased from {lake.root}, and reading its files again would restore"
            " them: erase them in the landing folder too, and confirm that with --landing-is-erased"
        )


def find_departed_customers(
    spark: SparkSession, lake_path: str, since: date
) -> DataFrame:
    """Return the customers, by normalized ID, that were last ingested before `since`."""
    df = read_bronze(spark, Lake(lake_path).bronze, CUSTOMERS).filter(
        isnotnull(CUSTOMERS.key)
    )
    last_sent = F.max(INGESTION_TS).alias("last_sent")
    customers = df.groupBy(_normalized_customer_id().alias(CUSTOMERS.key)).agg(
        last_sent
    )
    return customers.filter(col("last_sent") < timestamp_ntz_literal(since))


def erase_customers(
    spark: SparkSession, lake_path: str, customers: DataFrame
) -> DataFrame:
    """Delete the records of `customers`, and set their ID to null in transactions and sales.

    ID matching ignores ASCII case and surrounding spaces, and `customers` can be any size. Files
    that contained an ID are rewritten, including those with superseded rows. Bronze customers are
    erased last, so rerunning completes an interrupted erasure. Landing files belong to the source
    systems and are not modified; they stay marked as loaded, and reloading requires confirmation.

    Returns one row per table with `rows_before`, `rows_after`, `null_customer_rows` and
    `customer_count`.
    """
    lake = Lake(lake_path)
    ensure_not_streamed(spark, lake)
    bronze_customers = get_bronze_table(spark, lake.bronze, CUSTOMERS.name)
    dimension_tables = SilverDimension(spark, lake.silver, CUSTOMERS).tables
    dimension_tables.append(Table(spark, lake.silver, f"{CUSTOMERS.name}_current"))
    fact_tables = [get_bronze_table(spark, lake.bronze, TRANSACTIONS.name)]
    fact_tables.append(Table(spark, lake.silver, TRANSACTIONS.name))
    fact_tables += [
        Table(spark, lake.gold, name) for name in ("sales", PUBLISHED, QUARANTINED)
    ]
    edits = dict.fromkeys(dimension_tables, _drop_erased_rows) | dict.fromkeys(
        fact_tables, _nullify_erased_ids
    )

    FileLedger(bronze_customers).catch_up()
    rows_before = {}
    with temporary_folder(spark) as scratch_dir:
        ids_to_erase = customers.select(
            _normalized_customer_id().alias(_PERSON), lit(True).alias(_ERASED)
        ).distinct()
        ids_to_erase = broadcast_if_small(materialize(ids_to_erase, scratch_dir))
        if not ids_to_erase.isEmpty():
            FileSystem(spark, lake_path).write_text(
                f"{lake.bronze}/{_ERASURE_MARKER}", ""
            )
        for phase in (edits, {bronze_customers: _drop_erased_rows}):
            jobs = {
                t: partial(_rewrite_partitions, t, ids_to_erase, edit)
                for t, edit in phase.items()
                if t.exists()
            }
            rows_before.update(zip(jobs, run_concurrently(spark, jobs.values())))

    ids_by_table = {
        table.name: table.read(schema=f"{CUSTOMERS.key} string")
        for table in rows_before
    }
    rows_before_exprs = [
        when(col("table_name") == t.name, count) for t, count in rows_before.items()
    ]
    return union_and_group_by_name(ids_by_table, "table_name").agg(
        coalesce(*rows_before_exprs).cast("long").alias("rows_before"),
        F.count(IS_ROW).alias("rows_after"),
        (F.count(IS_ROW) - F.count(CUSTOMERS.key)).alias("null_customer_rows"),
        count_distinct(CUSTOMERS.key).alias("customer_count"),
    )


def _normalized_customer_id() -> Column:
    return translate(
        trim(CUSTOMERS.key), string.ascii_uppercase, string.ascii_lowercase
    )


def _drop_erased_rows(marked: DataFrame) -> DataFrame:
    return marked.filter(isnull(_ERASED))


def _nullify_erased_ids(marked: DataFrame) -> DataFrame:
    return marked.withColumn(CUSTOMERS.key, when(isnull(_ERASED), col(CUSTOMERS.key)))


def _rewrite_partitions(
    table: Table, people: DataFrame, edit: Callable[[DataFrame], DataFrame]
) -> int:
    """Apply `edit` to partitions containing any ID in `people`; return the original row count."""

    def mark_erased(df: DataFrame) -> DataFrame:
        normalized = df.withColumn(_PERSON, _normalized_customer_id())
        return skew_join(normalized, people, [_PERSON], "left").drop(_PERSON)

    existing = table.read_with_part()
    rows_before = existing.count()
    matched = mark_erased(existing).filter(_ERASED)
    if table.parts():
        partitions = table.unfolded_parts().union(distinct_partitions(matched))
        table.replace_parts(
            edit(mark_erased(table.read_with_part(partitions))).drop(_ERASED),
            partitions,
        )
    elif not matched.isEmpty():
        table.replace(edit(mark_erased(existing)).drop(_ERASED))
    return rows_before
