"""Reports on customer value, retention and change history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lit, struct, when

from tillhouse.cutoffs import REPORTING_DATE
from tillhouse.entities import CUSTOMERS
from tillhouse.functions.dates import month_index, month_start
from tillhouse.operators.temporal import get_field_changes
from tillhouse.plans.views import open_views
from tillhouse.task_size import materialize_in_small_tasks


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail with one row per customer field change, with old and new values."""
    return get_field_changes(
        open_views(spark, folder).history(CUSTOMERS), [CUSTOMERS.key]
    )


def customer_value(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute recency, frequency, spend and most used payment method per current customer.

    Only sales before `as_of` are included. Customers with no sales are kept, with zero counts.
    """
    views = open_views(spark, folder)
    sales = views.priced().filter((col("sale_date") < as_of) & isnotnull("customer_id"))

    # Pre-aggregate in one pass so even the skewed walk-in account has one row per day or method.
    subtotals = sales.groupingSets(
        [["customer_id", "sale_date"], ["customer_id", "payment_method"]],
        "customer_id",
        "sale_date",
        "payment_method",
    ).agg(count("*").alias("sales"), F.sum("net_sales_amount").alias("amount"))
    is_day = isnotnull("sale_date")
    is_method = isnotnull("payment_method")
    most_used_method = F.min(when(is_method, struct(-col("sales"), "payment_method")))
    metrics = subtotals.groupBy("customer_id").agg(
        F.sum(when(is_day, col("sales"))).alias("sale_count"),
        count("sale_date").alias("active_days"),
        datediff(lit(as_of), F.max("sale_date")).alias("recency_days"),
        F.sum(when(is_day, col("amount"))).alias("total_sales"),
        most_used_method["payment_method"].alias("usual_payment"),
    )
    customers = views.current(CUSTOMERS, "city").join(metrics, "customer_id", "left")
    return materialize_in_small_tasks(
        customers.fillna(0, ["sale_count", "active_days"])
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly cohort that buys in its join month and each later month."""
    views = open_views(spark, folder)
    cohort_members = (
        views.current(CUSTOMERS, "join_date")
        .filter(isnotnull("join_date"))
        .select("customer_id", month_start("join_date").alias("cohort_month"))
    )
    active_months = (
        views.transactions("sale_date", "customer_id")
        .select("customer_id", month_index("sale_date").alias("month"))
        .distinct()
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    return (
        active_months.join(cohort_members, "customer_id")
        .withColumn("months_since", col("month") - month_index("cohort_month"))
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
        )
    )
