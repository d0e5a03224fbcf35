"""Sales reports beyond the daily rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    count_distinct,
    count_if,
    equal_null,
    expr,
    get,
    grouping_id,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from tillhouse.cutoffs import LAST_PUBLICATION_DATE
from tillhouse.entities import INGESTION_TS, PRODUCTS, STORES, TRANSACTIONS, Entity
from tillhouse.functions.columns import is_distinct_from, round_to_cents
from tillhouse.functions.dates import timestamp_ntz_literal, month_start
from tillhouse.operators.key_filter import KeyBloomFilter
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.temporal import join_as_of
from tillhouse.plans.marts import (
    SALES_COLUMNS,
    price_sales,
    region_totals,
    top_region_per_day,
    with_amounts,
)
from tillhouse.plans.views import Views, open_views
from tillhouse.task_size import materialize_in_small_tasks


def join_as_of_sale_date(
    transactions: DataFrame, views: Views, dimension: Entity, column: str
) -> DataFrame:
    """Join a dimension's `column` as of noon on the sale date, after that day's load."""
    noon = col("sale_date").cast("timestamp_ntz") + expr("INTERVAL 12 HOURS")
    return join_as_of(
        transactions, views.history(dimension), dimension.key, noon, [column]
    )


def sales_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact with price and region as of the sale date, ignoring later changes.

    Both are null if the sale has no date or predates the first version of its product or store.
    """
    views = open_views(spark, folder)
    priced = join_as_of_sale_date(views.transactions(), views, PRODUCTS, "unit_price")
    return with_amounts(join_as_of_sale_date(priced, views, STORES, "region")).select(
        *SALES_COLUMNS
    )


def sales_restatement(
    spark: SparkSession, folder: str, published_before: date = LAST_PUBLICATION_DATE
) -> DataFrame:
    """Return sales published from loads before the cutoff date that a rebuild would restate.

    Flags give the reason: the transaction changed (`corrected`), its price changed (`repriced`),
    or its region changed (`moved`).
    """
    views = open_views(spark, folder)
    pairs = _pair_cutoff_and_current_versions(
        views.typed(TRANSACTIONS), published_before
    )
    pairs = _add_pricing_for_side(pairs, "old", views.before(published_before))
    pairs = _add_pricing_for_side(pairs, "new", views)
    return pairs.select(
        TRANSACTIONS.key,
        is_distinct_from("old", "new").alias("corrected"),
        is_distinct_from("old_price", "new_price").alias("repriced"),
        is_distinct_from("old_region", "new_region").alias("moved"),
        "old_region",
        "new_region",
        "old_net",
        "new_net",
    ).filter("corrected OR repriced OR moved")


def _pair_cutoff_and_current_versions(
    transactions: DataFrame, cutoff: date
) -> DataFrame:
    """Pair each transaction's version as of `cutoff` with its current version.

    Transactions received only once are the same on both sides and skip the shuffle.
    """
    state = struct(*TRANSACTIONS.attributes)
    version = struct(INGESTION_TS, state.alias("state"))
    was_loaded = col(INGESTION_TS) < timestamp_ntz_literal(cutoff)
    transactions = transactions.filter(isnotnull(TRANSACTIONS.key))
    duplicate_filter = KeyBloomFilter.of_repeated(transactions, TRANSACTIONS.key)
    single_version = duplicate_filter.others(transactions, TRANSACTIONS.key).filter(
        was_loaded
    )
    return (
        duplicate_filter.passing(transactions, TRANSACTIONS.key)
        .select(
            TRANSACTIONS.key, version.alias("delivery"), was_loaded.alias("was_loaded")
        )
        .groupBy(TRANSACTIONS.key)
        .agg(
            F.max(when(col("was_loaded"), col("delivery")))["state"].alias("old"),
            F.max("delivery")["state"].alias("new"),
        )
        .filter(isnotnull("old"))
        .union(
            single_version.select(
                TRANSACTIONS.key, state.alias("old"), state.alias("new")
            )
        )
    )


def _add_pricing_for_side(pairs: DataFrame, side: str, views: Views) -> DataFrame:
    """Add price, region and net amount for one `side` of each pair, using dimensions in `views`."""
    products = views.current(PRODUCTS, "unit_price")
    stores = views.current(STORES, "region")
    extra_columns = [name for name in pairs.columns if name != TRANSACTIONS.key]
    return price_sales(
        pairs.select("*", f"{side}.*"), products, stores, *extra_columns
    ).select(
        *pairs.columns,
        col("unit_price").alias(f"{side}_price"),
        col("region").alias(f"{side}_region"),
        col("net_sales_amount").alias(f"{side}_net"),
    )


def top_region_restatement(
    spark: SparkSession, folder: str, published_before: date = LAST_PUBLICATION_DATE
) -> DataFrame:
    """Return days whose top region differs from the one published from loads before the cutoff.

    Accounts for late-arriving sales, corrections, price changes and store region changes. Days
    with no remaining sales have no top region and are excluded.
    """
    views = open_views(spark, folder)
    old = top_region_per_day(region_totals(views.before(published_before).sales()))
    new = top_region_per_day(region_totals(views.sales()))
    return (
        old.toDF("sale_date", "old_region", "old_total")
        .join(
            new.toDF("_day", "new_region", "new_total"), equal_null("sale_date", "_day")
        )
        .filter(is_distinct_from("old_region", "new_region"))
        .drop("_day")
    )


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net sales, cost of goods and margin per month and category at current prices.

    The three amounts cover only the `costed_count` sales that have both a net amount and a cost,
    so missing costs don't inflate the margin.
    """
    sales = open_views(spark, folder).priced("category", "sub_category", "cost_price")
    is_costed = isnotnull("net_sales_amount") & isnotnull("cost_price")
    net_sales = F.sum(when(is_costed, col("net_sales_amount")))
    cost_of_goods = F.sum(when(is_costed, col("quantity") * col("cost_price")))
    month = month_start("sale_date").alias("sale_month")
    return sales.groupBy(month, "category", "sub_category").agg(
        F.count("*").alias("sale_count"),
        count_if(is_costed).alias("costed_count"),
        net_sales.alias("net_sales"),
        cost_of_goods.alias("cost_of_goods"),
        (net_sales - cost_of_goods).alias("gross_margin"),
    )


def top_products_by_region(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by net sales for each month and region."""
    totals = (
        open_views(spark, folder)
        .sales()
        .filter(isnotnull("sale_date") & isnotnull("net_sales_amount"))
        .groupBy(month_start("sale_date").alias("sale_month"), "region", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("net_sales_amount").alias("total_sales"),
        )
    )
    order_by = [round_to_cents("total_sales").desc(), asc("product_id")]
    top_products = top_per_group(
        totals, ["sale_month", "region"], order_by, count, place="place"
    )
    return top_products.select(
        "sale_month", "region", "place", "product_id", "units", "total_sales"
    )


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales, units and distinct customers by month, region and store.

    Includes subtotals and a grand total. `grain` distinguishes these from groups whose store,
    region or month is null in the data.
    """
    levels = ("sale_month", "region", "store_id")
    # Pre-aggregate by customer because the rollup expands each input row into four.
    customer_totals = (
        open_views(spark, folder)
        .sales()
        .withColumn("sale_month", month_start("sale_date"))
        .groupBy(*levels, "customer_id")
        .agg(
            F.count("*").alias("sales"),
            F.sum("quantity").alias("quantity"),
            F.sum("net_sales_amount").alias("amount"),
        )
    )
    grain = get(lit(["store", "region", "month", "total"]), bit_count(grouping_id()))
    totals = customer_totals.rollup(*levels).agg(
        grain.alias("grain"),
        F.sum("sales").alias("sale_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("total_sales"),
    )
    metrics = ("sale_count", "customer_count", "units", "total_sales")
    return materialize_in_small_tasks(totals.select("grain", *levels, *metrics))


def store_rolling_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily net sales per store with rolling 7-day, month-to-date and week-ago totals.

    Window frames span calendar days, including days without sales. The input is pre-aggregated to
    one row per store and day.
    """
    daily_sales = (
        open_views(spark, folder)
        .priced()
        .filter(
            "store_id IS NOT NULL AND sale_date IS NOT NULL AND net_sales_amount IS NOT NULL"
        )
        .groupBy("store_id", "sale_date")
        .agg(F.sum("net_sales_amount").alias("day_sales"))
        .withColumns({"day": unix_date("sale_date"), "month": month_start("sale_date")})
    )
    store_window = Window.partitionBy("store_id").orderBy("day")
    store_month_window = Window.partitionBy("store_id", "month").orderBy("day")
    total = F.sum("day_sales")
    return daily_sales.select(
        "store_id",
        "sale_date",
        "day_sales",
        total.over(store_window.rangeBetween(-6, 0)).alias("week_sales"),
        total.over(store_month_window).alias("month_to_date"),
        total.over(store_window.rangeBetween(-7, -7)).alias("week_ago_sales"),
    )
