"""Silver and gold views used as input by reports, checks and models.

These consumers all take a single `folder`. If it is a lake, they read its stored tables and so skip
type casting and deduplication. If it only contains bronze tables, they derive the same rows on the
fly, using the same operators as the scheduled jobs.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillhouse.entities import (
    INGESTION_TS,
    PRODUCTS,
    SILVER_LINEAGE,
    STORES,
    TRANSACTIONS,
    Entity,
)
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.lake import (
    Lake,
    SilverDimension,
    get_latest_transactions_table,
    read_bronze,
)
from tillhouse.operators.conform import conform
from tillhouse.operators.history import build_history
from tillhouse.operators.ranking import latest_per_key, resolve_duplicate_keys
from tillhouse.plans.marts import SALES_COLUMNS, price_sales, with_amounts, with_price
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table


def open_views(spark: SparkSession, folder: str) -> Views:
    """Return the views for `folder`, which is a lake root or contains the four bronze tables."""
    lake = Lake(folder)
    if FileSystem(spark, folder).exists(lake.bronze):
        return StoredViews(spark, lake)
    return Views(spark, folder)


class Views:
    """Views derived from the `bronze` tables, optionally limited to rows loaded before a cutoff."""

    def __init__(
        self, spark: SparkSession, bronze: str, loaded_before: date | None = None
    ):
        self._spark = spark
        self._bronze = bronze
        self._loaded_before = loaded_before
        self._opened: dict[Entity, DataFrame] = {}

    def before(self, cutoff: date) -> Views:
        """Return point-in-time views that only include rows loaded before `cutoff`."""
        return Views(self._spark, self._bronze, cutoff)

    def raw(self, entity: Entity) -> DataFrame:
        """Return the bronze rows. Files are listed once, so a report sees a consistent snapshot."""
        if entity not in self._opened:
            df = read_bronze(self._spark, self._bronze, entity)
            if self._loaded_before is not None:
                df = df.filter(
                    col(INGESTION_TS) < timestamp_ntz_literal(self._loaded_before)
                )
            self._opened[entity] = df
        return self._opened[entity]

    def typed(self, entity: Entity) -> DataFrame:
        """Return all ingested rows, conformed to the silver schema."""
        return conform(self.raw(entity), entity)

    def history(self, dimension: Entity) -> DataFrame:
        """Return the SCD2 history of a dimension, sequenced by ingestion timestamp."""
        return build_history(
            self.typed(dimension), [dimension.key], INGESTION_TS, SILVER_LINEAGE
        )

    def transactions(self, *columns: str) -> DataFrame:
        """Return the id and `columns` (default: all attributes) of each transaction's latest row."""
        return self._latest(TRANSACTIONS, columns)

    def current(self, dimension: Entity, *columns: str) -> DataFrame:
        """Return the key and `columns` (default: all attributes) of each current version."""
        return self._latest(dimension, columns).filter(isnotnull(dimension.key))

    def priced(self, *product_columns: str) -> DataFrame:
        """Return sales without the region, adding `product_columns` from the current product."""
        products = self.current(PRODUCTS, "unit_price", *product_columns)
        return with_amounts(with_price(self.transactions(), products, *product_columns))

    def sales(self) -> DataFrame:
        """Return the latest row of each transaction, with the current price and region."""
        products = self.current(PRODUCTS, "unit_price")
        stores = self.current(STORES, "region")
        return price_sales(self.transactions(), products, stores)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame from these views so it can be reused without recomputation."""
        return materialize(df)

    def _latest(self, entity: Entity, columns: tuple[str, ...]) -> DataFrame:
        # Ties are broken from left to right, so columns after the last requested one can't affect
        # the result. Prune them so they are neither read nor shuffled.
        typed_df = self.typed(entity)
        requested_columns = columns or tuple(entity.attributes)
        sort_columns = [
            INGESTION_TS,
            *(name for name in typed_df.columns if name != INGESTION_TS),
        ]
        required_columns = sort_columns[
            : max(map(sort_columns.index, requested_columns)) + 1
        ]
        df = typed_df.selectExpr(*required_columns)
        deduplicate = partial(latest_per_key, keys=[entity.key], sequence=INGESTION_TS)
        # Most transactions arrive only once, whereas dimension keys repeat in every full snapshot.
        has_few_duplicates = entity is TRANSACTIONS
        latest_df = (
            resolve_duplicate_keys(df, entity.key, deduplicate)
            if has_few_duplicates
            else deduplicate(df)
        )
        return latest_df.selectExpr(entity.key, *requested_columns)


class StoredViews(Views):
    """The same views, read from a lake's silver and gold tables as of its last run."""

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake.bronze)
        self._lake = lake

    def history(self, dimension: Entity) -> DataFrame:
        return SilverDimension(
            self._spark, self._lake.silver, dimension
        ).history.table.read()

    def sales(self) -> DataFrame:
        return (
            Table(self._spark, self._lake.gold, "sales").read().select(*SALES_COLUMNS)
        )

    def reusable(self, df: DataFrame) -> DataFrame:
        return df

    def _latest(self, entity: Entity, columns: tuple[str, ...]) -> DataFrame:
        if entity is TRANSACTIONS:
            df = get_latest_transactions_table(
                self._spark, self._lake.silver
            ).table.read()
        else:
            df = SilverDimension(
                self._spark, self._lake.silver, entity
            ).history.current()
        return df.select(entity.key, *(columns or entity.attributes))
