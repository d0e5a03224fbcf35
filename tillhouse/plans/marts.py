"""DataFrame transformations that build the sales marts.

Null grouping keys are kept throughout: sales from an unknown store are grouped under a null region,
and sales without a valid date under a null date, so the totals always reconcile with overall sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, count, desc, lit

from tillhouse.functions.columns import round_to_cents
from tillhouse.operators.joins import broadcast_if_small, skew_join
from tillhouse.operators.ranking import top_per_group

SALES_COLUMNS = (
    "transaction_id",
    "sale_date",
    "customer_id",
    "product_id",
    "store_id",
    "region",
    "quantity",
    "unit_price",
    "discount",
    "payment_method",
    "gross_sales_amount",
    "net_sales_amount",
)


def with_price(
    transactions: DataFrame, products: DataFrame, *extra_columns: str
) -> DataFrame:
    """Left join `unit_price` from `products` (one row per product). Unmatched rows get null."""
    prices = broadcast_if_small(
        products.select("product_id", "unit_price", *extra_columns)
    )
    return skew_join(transactions, prices, ["product_id"], "left")


def with_region(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join `region` from `stores` (one row per store). Unmatched rows get null."""
    return skew_join(
        transactions, stores.select("store_id", "region"), ["store_id"], "left"
    )


def with_amounts(priced_df: DataFrame) -> DataFrame:
    """Add the gross and net amount. The discount is an amount off the row, not a rate."""
    gross = col("quantity") * col("unit_price")
    net = gross - coalesce("discount", lit(0))
    return priced_df.withColumns({"gross_sales_amount": gross, "net_sales_amount": net})


def price_sales(
    transactions: DataFrame, products: DataFrame, stores: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the sales fact by enriching every transaction with its price, region and amounts."""
    sales = with_amounts(with_region(with_price(transactions, products), stores))
    return sales.selectExpr(*SALES_COLUMNS, *extra_columns)


def region_totals(
    sales: DataFrame, amount_column: str = "net_sales_amount"
) -> DataFrame:
    """Sum net sales by day and region. Set `amount_column` to roll up finer-grained totals."""
    return sales.groupBy("sale_date", "region").agg(
        F.sum(amount_column).alias("total_sales")
    )


def payment_totals(sales: DataFrame) -> DataFrame:
    """Count sales (including null amounts) and sum net sales by day, region and payment method."""
    return sales.groupBy("sale_date", "region", "payment_method").agg(
        count("*").alias("payment_count"),
        F.sum("net_sales_amount").alias("total_sales"),
    )


def top_region_per_day(totals: DataFrame) -> DataFrame:
    """Return each day's top region in `region_totals`. Break ties by name, nulls first."""
    order_by = [
        round_to_cents("total_sales").desc_nulls_last(),
        asc_nulls_first("region"),
    ]
    return top_per_group(totals, ["sale_date"], order_by)


def top_payment_per_region(totals: DataFrame) -> DataFrame:
    """Return the most used payment method for each day and region in `payment_totals`.

    Ties are broken by total sales descending, then by name ascending with nulls first.
    """
    order_by = [
        desc("payment_count"),
        round_to_cents("total_sales").desc_nulls_last(),
        asc_nulls_first("payment_method"),
    ]
    return top_per_group(totals, ["sale_date", "region"], order_by)
