"""Quality filter: high perplexity under a model trained on trusted text suggests low quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    every,
    exp,
    lit,
    log,
    struct,
)

from tillhouse.llm.kneser_ney import compute_perplexities, train
from tillhouse.llm.steps import stored
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import temporary_folder

# Quantiles are computed exactly over a log-perplexity histogram with a bin width of 0.001.
_LEVELS_PER_UNIT = 1000

_MAX_BROADCAST_IDS = 1_000_000


def classify_by_perplexity(
    docs: DataFrame, trusted_docs: DataFrame, keep_percent: int = 90
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `n_words`, `perplexity`, `threshold` and `kept` flag.

    A Kneser-Ney model is trained on all of `trusted_docs`. Perplexities are not comparable across
    languages, so each `lang` has its own threshold at the `keep_percent` percentile. All documents
    in the same histogram bin as the threshold (0.001 in log perplexity) are kept. Documents in the
    training set score better than unseen text would.

    A null `lang` is treated as a separate language. A null or blank text has no perplexity, is not
    kept and is excluded from the quantiles. Duplicate rows and rows with null or duplicate ids are
    each counted and get their own output row. Texts are scored in full, using memory linear in the
    longest text. Without trusted text, all documents get the same score. Other columns are ignored,
    and empty input returns an empty result.
    """
    if not 0 < keep_percent <= 100:
        raise ValueError("keep_percent must be above 0 and at most 100")
    with temporary_folder(docs.sparkSession) as model_dir:
        scores = compute_perplexities(docs, train(trusted_docs, model_dir))
    # Wrap `lang` in a struct to make the join key null-safe.
    scores = scores.withColumns(
        {
            "language": struct("lang"),
            "level": ceil(log("perplexity") * _LEVELS_PER_UNIT),
        }
    )
    thresholds = stored(_compute_quantile_levels(scores, keep_percent))
    return skew_join(scores, thresholds, ["language"], "left").select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        exp(col("limit") / _LEVELS_PER_UNIT).alias("threshold"),
        coalesce(col("level") <= col("limit"), lit(False)).alias("kept"),
    )


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled documents whose labels all have `quality` = 1 and `toxic` = 0."""
    is_trusted = col("quality").eqNullSafe(1) & col("toxic").eqNullSafe(0)
    doc_flags = labels.groupBy("doc_id").agg(every(is_trusted).alias("good"))
    trusted_ids = stored(doc_flags.filter("good").drop("good"))
    return docs.join(
        (
            broadcast(trusted_ids)
            if trusted_ids.count() <= _MAX_BROADCAST_IDS
            else trusted_ids
        ),
        "doc_id",
        "semi",
    )


def _compute_quantile_levels(scores: DataFrame, percentile: int) -> DataFrame:
    histogram = (
        scores.filter(col("level").isNotNull()).groupBy("language", "level").count()
    )
    language_window = Window.partitionBy("language")
    cumulative = F.sum("count").over(language_window.orderBy("level"))
    total = F.sum("count").over(language_window)
    upper_bins = histogram.withColumn(
        "reached", 100 * cumulative >= percentile * total
    ).filter("reached")
    return upper_bins.groupBy("language").agg(F.min("level").alias("limit"))
