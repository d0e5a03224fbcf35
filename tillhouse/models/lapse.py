"""Predict customer churn."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from tillhouse.cutoffs import CHURN_HOLDOUT_START
from tillhouse.plans.views import open_views
from tillhouse.sources.scratch import materialize
from tillhouse.task_size import estimate_input_bytes, small_tasks

# Count visits over fixed-length windows so features are consistent between training and scoring.
_RECENT_DAYS = 28
_LOOKBACK_DAYS = 70


def customer_lapse_prediction(
    spark: SparkSession, folder: str, as_of: date = CHURN_HOLDOUT_START, days: int = 28
) -> DataFrame:
    """Predict the probability that a customer has no sales in the `days` days starting at `as_of`.

    Trains a logistic regression on a snapshot from `days` days earlier, whose labels are known by
    `as_of`. Later sales are used only for `lapsed`, the ground truth for evaluating `lapse_score`.
    """
    visits = (
        open_views(spark, folder)
        .transactions("sale_date", "customer_id")
        .select("customer_id", "sale_date")
        .dropna()
        .distinct()
    )
    train_stats = _aggregate_visits(as_of - timedelta(days), days)
    scoring_stats = _aggregate_visits(as_of, days)
    with small_tasks(spark, estimate_input_bytes(visits)):
        customers = materialize(
            visits.groupBy("customer_id")
            .agg(train_stats.alias("past"), scoring_stats.alias("now"))
            .filter(isnotnull("now.recency_days"))
        )
    train_df = _with_features(
        customers.select("past.*").filter(isnotnull("recency_days"))
    )
    scoring_df = _with_features(customers.select("customer_id", "now.*"))

    total_count, lapsed_count = train_df.select(count("*"), count_if("lapsed")).first()
    if 0 < lapsed_count < total_count:
        estimator = LogisticRegression(regParam=0.001, tol=1e-4)
        model = estimator.fit(
            train_df.withColumn("label", col("lapsed").cast("double"))
        )
        scoring_df = model.transform(scoring_df)
        score = vector_to_array(col("probability"))[1]
    else:
        # Fall back to the smoothed base rate unless the training data contains both classes.
        score = lit((lapsed_count + 1) / (total_count + 2))
    return scoring_df.select(
        "customer_id", "recency_days", "lapsed", score.alias("lapse_score")
    )


def _aggregate_visits(as_of: date, days: int) -> Column:
    """Aggregate a customer's visits into point-in-time features at `as_of` and the `lapsed` label."""
    days_ago = datediff(lit(as_of), "sale_date")
    return struct(
        F.min(when(days_ago > 0, days_ago)).alias("recency_days"),
        least(F.max(days_ago), lit(_LOOKBACK_DAYS)).alias("known_days"),
        count_if(days_ago.between(1, _RECENT_DAYS)).alias("recent_visits"),
        count_if(days_ago.between(1, _LOOKBACK_DAYS)).alias("visits"),
        (count_if(days_ago.between(1 - days, 0)) == 0).alias("lapsed"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    # Inactivity is a stronger churn signal for frequent customers than for occasional ones.
    missed_visits = col("recency_days") * try_divide("visits", "known_days")
    feature_cols = [
        "recency_days",
        "known_days",
        "recent_visits",
        "visits",
        missed_visits,
    ]
    return df.withColumn("features", array_to_vector(array(*map(log1p, feature_cols))))
