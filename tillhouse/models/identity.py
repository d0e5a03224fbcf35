"""Find customer accounts that belong to the same person."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    nullif,
    trim,
)

from tillhouse.entities import CUSTOMERS
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.plans.views import open_views

# Sentinel value that source systems use for an unknown birth date.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)


def normalize_personal_details(customers: DataFrame) -> DataFrame:
    """Normalize the name, birth date and city of every ingested customer record for matching.

    Text is lowercased and trimmed. Empty strings and the sentinel birth date become null.
    """

    def normalize_text(name: str) -> Column:
        return nullif(lower(trim(name)), lit("")).alias(name)

    birth_date = nullif(col("birth_date"), lit(UNKNOWN_BIRTH_DATE)).alias("birth_date")
    return customers.filter(isnotnull("customer_id")).select(
        "customer_id",
        normalize_text("first_name"),
        normalize_text("last_name"),
        birth_date,
        normalize_text("city"),
    )


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that have ever shared a full name and birth date, directly or transitively.

    Historical records are included, so a surname change links accounts under the old and new names.
    Returns one row per account, with its group's minimum customer id and size.
    """
    match_keys = ["first_name", "last_name", "birth_date"]
    details = normalize_personal_details(open_views(spark, folder).typed(CUSTOMERS))
    identities = details.select("customer_id", *match_keys).dropna().distinct()
    # Linking each account to its identity's minimum id gives the same components as linking all pairs.
    min_ids = identities.groupBy(*match_keys).agg(
        F.min("customer_id").alias("first_id")
    )
    edges = skew_join(identities, min_ids, match_keys, "inner")
    components = connected_components(edges, "customer_id", "first_id").toDF(
        "customer_id", "group_id"
    )

    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        details.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
    )
    return skew_join(members, group_sizes, ["group_id"], "left").fillna(1, "group_size")
