"""Recommend products that a customer has not purchased yet.

Customers are clustered by preference, using a multinomial mixture fitted with hard EM, and are
recommended the most popular products in their cluster. Every step is a join or aggregation over
purchases, so cost scales with purchase count, not with customers x products or basket size squared.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.cutoffs import HOLDOUT_START
from tillhouse.models.baskets import get_purchases
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.views import open_views
from tillhouse.sources.scratch import materialize

# Fraction of a product's total buyers added to every cluster, so unseen products are still ranked.
_SMOOTHING = 0.01

_PURCHASE_KEY = ["customer_id", "product_id"]


def product_recommendations(
    spark: SparkSession,
    folder: str,
    as_of: date = HOLDOUT_START,
    count: int = 10,
    tastes: int = 16,
    shortlist: int = 200,
) -> DataFrame:
    """Return the top `count` unpurchased products for each customer with a purchase before `as_of`.

    Training uses only purchases before `as_of`; `hit` flags products that were purchased later.
    `tastes` is the number of clusters. `shortlist` affects performance but not the result; see
    `_get_top_unpurchased`.
    """
    is_training = col("sale_date") < as_of
    history = materialize(
        get_purchases(open_views(spark, folder))
        .groupBy(*_PURCHASE_KEY)
        .agg(F.max(is_training).alias("early"))
    )
    purchases = history.filter("early").drop("early")
    assignments = materialize(
        _assign_clusters(purchases, _seed_clusters(purchases, tastes), tastes)
    )
    popularity = materialize(
        _compute_cluster_popularity(purchases, assignments, tastes)
    )
    scores = popularity.select(
        "product_id", posexplode("buyers").alias("taste", "score")
    )
    customers = assignments.select("customer_id", col("tastes")[0].alias("taste"))

    recommendations = _get_top_unpurchased(
        customers, purchases, scores, count, max(shortlist, count)
    )
    holdout = history.filter(~col("early")).select(
        *_PURCHASE_KEY, lit(True).alias("hit")
    )
    evaluated = recommendations.join(holdout, _PURCHASE_KEY, "left").fillna(
        False, "hit"
    )
    return evaluated.select("customer_id", "place", "product_id", "hit")


def _seed_clusters(purchases: DataFrame, tastes: int) -> DataFrame:
    """Seed each cluster with the buyers of one best seller. Initial clusters may overlap."""
    best_sellers = (
        purchases.groupBy("product_id").count().orderBy(desc("count"), "product_id")
    )
    seed_products = [row.product_id for row in best_sellers.take(tastes)]
    cluster = (
        array_position(lit(seed_products).cast("array<string>"), col("product_id")) - 1
    )
    seed_purchases = purchases.filter(col("product_id").isin(seed_products))
    return seed_purchases.groupBy("customer_id").agg(
        collect_set(cluster.cast("int")).alias("tastes")
    )


def _compute_cluster_popularity(
    purchases: DataFrame, assignments: DataFrame, tastes: int
) -> DataFrame:
    """Return an array of smoothed per-cluster buyer counts for each product."""

    def count_buyers(cluster: int) -> Column:
        weight = when(array_contains("tastes", cluster), 1 / size("tastes")).otherwise(
            0
        )
        return F.sum(weight) + F.count("*") * _SMOOTHING

    joined = skew_join(purchases, assignments, ["customer_id"], "left")
    return joined.groupBy("product_id").agg(
        array(*map(count_buyers, range(tastes))).alias("buyers")
    )


def _assign_clusters(
    purchases: DataFrame, assignments: DataFrame, tastes: int
) -> DataFrame:
    """Assign each customer to the cluster that maximises the likelihood of their purchases."""
    popularity = materialize(
        _compute_cluster_popularity(purchases, assignments, tastes)
    )
    buyer_counts = [col("buyers")[cluster] for cluster in range(tastes)]
    totals = popularity.select(*map(F.sum, buyer_counts)).first()
    log_probs = array(
        *[log(buyers / total) for buyers, total in zip(buyer_counts, totals)]
    )
    products = popularity.select("product_id", log_probs.alias("log_chances"))
    log_likelihoods = array(
        *[F.sum(col("log_chances")[cluster]) for cluster in range(tastes)]
    )
    best_cluster = (array_position("fits", array_max("fits")) - 1).cast("int")
    return (
        skew_join(purchases, products, ["product_id"], "inner")
        .groupBy("customer_id")
        .agg(log_likelihoods.alias("fits"))
        .select("customer_id", array(best_cluster).alias("tastes"))
    )


def _get_top_unpurchased(
    customers: DataFrame,
    purchases: DataFrame,
    scores: DataFrame,
    count: int,
    shortlist: int,
) -> DataFrame:
    """Return each customer's `count` highest-scoring unpurchased products.

    The top `shortlist` products per cluster cover most customers. For those who have purchased
    nearly all of them, the fallback searches only up to rank (products purchased + `count`).
    """
    order = [desc("score"), asc("product_id")]
    shortlisted = materialize(
        top_per_group(scores, ["taste"], order, shortlist, place="rank")
    )
    selections = materialize(
        _pick_from_shortlists(customers, purchases, shortlisted, count, shortlist)
    )

    resolved = selections.filter("settled").select(
        "customer_id", posexplode("picks").alias("position", "product_id")
    )
    resolved = resolved.withColumn("place", col("position") + 1)
    search_depths = materialize(
        skew_join(
            purchases, selections.filter(~col("settled")), ["customer_id"], "inner"
        )
        .groupBy("customer_id", "taste")
        .agg((F.count("*") + count).cast("int").alias("depth"))
    )
    max_depth = search_depths.select(F.max("depth")).first()[0] or 0
    ranked = top_per_group(scores, ["taste"], order, max_depth, place="rank")
    candidate_ranks = search_depths.withColumn(
        "rank", explode(sequence(lit(1), "depth"))
    )
    candidates = skew_join(candidate_ranks, ranked, ["taste", "rank"], "inner")
    candidates = candidates.join(purchases, _PURCHASE_KEY, "anti")
    fallback = top_per_group(candidates, ["customer_id"], order, count, place="place")
    return resolved.select(*_PURCHASE_KEY, "place").union(
        fallback.select(*_PURCHASE_KEY, "place")
    )


def _pick_from_shortlists(
    customers: DataFrame,
    purchases: DataFrame,
    shortlisted: DataFrame,
    count: int,
    shortlist: int,
) -> DataFrame:
    """Select each customer's `picks` from the shortlist; `settled` means no fallback is needed.

    Array sizes are bounded: each holds at most the `shortlist` products of every cluster.
    """
    sorted_products = sort_array(collect_list(struct("rank", "product_id")))[
        "product_id"
    ]
    cluster_shortlists = shortlisted.groupBy("taste").agg(
        sorted_products.alias("listed")
    )
    purchased = (
        skew_join(
            purchases,
            shortlisted.select("product_id").distinct(),
            ["product_id"],
            "semi",
        )
        .groupBy("customer_id")
        .agg(collect_list("product_id").alias("owned"))
    )
    unpurchased = coalesce(array_except("listed", "owned"), "listed")
    return (
        customers.join(purchased, "customer_id", "left")
        .join(broadcast(cluster_shortlists), "taste")
        .withColumn("picks", F.slice(unpurchased, 1, count))
        .withColumn("settled", (size("picks") == count) | (size("listed") < shortlist))
        .select("customer_id", "taste", "picks", "settled")
    )
