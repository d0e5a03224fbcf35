"""Cluster customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tillhouse.cutoffs import REPORTING_DATE
from tillhouse.entities import WALK_IN_CUSTOMER
from tillhouse.plans.views import Views, open_views
from tillhouse.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "active_days", "spend")


def customer_segments(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE, segments: int = 5
) -> DataFrame:
    """Assign each customer with a sale before `as_of` to one of `segments` k-means clusters.

    RFM features are log1p-transformed and standardised so that none dominates through scale or
    outliers. Centroids are fitted on all customers. Infinite or NaN spend is returned unchanged
    but mean-imputed for clustering. With fewer distinct feature vectors than `segments`, each
    vector gets its own segment.
    """
    customers = materialize(_compute_rfm(open_views(spark, folder), as_of))
    log_features = [
        when(col(name) < float("inf"), log1p(name)) for name in _RFM_COLUMNS
    ]
    moments = [array(*map(statistic, log_features)) for statistic in (avg, stddev_pop)]
    means, stddevs = customers.select(*moments).first()
    scaled = [
        (feature - lit(mean)) / (stddev or 1)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features = array(*[coalesce(feature, lit(0.0)) for feature in scaled])
    num_clusters = customers.select(features).distinct().limit(segments).count()
    if num_clusters < 2:
        return customers.withColumn("segment", lit(0))

    features_df = customers.withColumn("features", array_to_vector(features))
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="segment",
        initSteps=5,
        maxIter=50,
        tol=0.01,
        seed=1,
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def _compute_rfm(views: Views, as_of: date) -> DataFrame:
    """Compute RFM metrics per customer. Spend is 0 if net sales are negative or null."""
    return (
        views.priced()
        .filter((col("sale_date") < as_of) & (col("customer_id") != WALK_IN_CUSTOMER))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("sale_date")).alias("recency_days"),
            count_distinct("sale_date").alias("active_days"),
            greatest(F.sum("net_sales_amount"), lit(0.0)).alias("spend"),
        )
    )
