"""Quality rules that reject repetitive documents, using metrics computed with suffix arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, regexp_count, size, split

from tillhouse.llm.corpus import WORD_PATTERN, map_texts, row_struct, text_or_empty
from tillhouse.llm.kernels.word_repeats import METRICS_SCHEMA, measure_repeats

_SYMBOL = r"[#*$%&|<>]"
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds, measured in words. A document exactly at a threshold passes.

    The base rules require at least `min_words` words, with at most `max_window_percent` of them in
    repeated n-grams of size `window`. In addition, maximal repeats of at least `min_repeat` words
    may cover at most `max_covered_percent` of the text, and none may be longer than `max_repeat`.
    """

    min_words: int = 50
    window: int = 3
    max_window_percent: int = 50
    min_repeat: int = 10
    max_covered_percent: int = 30
    max_repeat: int = 200


DEFAULT_RULES = RepetitionRules()


def score_repetition(
    docs: DataFrame, rules: RepetitionRules = DEFAULT_RULES
) -> DataFrame:
    """Return each row's `doc_id`, repetition metrics, and `base_failed` and `kept` flags.

    Words are split on ASCII whitespace and compared exactly. Every occurrence of a repeat counts,
    including the first and any that overlap. The metrics are `n_words`, `word_chars`, `n_symbols`
    (markup symbols), `n_dup_lines` (lines that contain a word and duplicate an earlier line),
    `n_repeat_words` (words in repeated n-grams), `n_covered_words` (words in maximal repeats) and
    `longest_repeat`.

    A null or empty text scores 0 on every metric and fails. Rows are scored independently,
    regardless of id, without a shuffle and using memory linear in the longest text. Other columns
    are ignored, and empty input returns an empty result.
    """
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    count_columns = [
        regexp_count(text_or_empty(), lit(_SYMBOL)).cast("long").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
    ]
    return _with_repetition_metrics(
        docs.select("doc_id", "text", lines.alias("lines")),
        ["doc_id", *count_columns],
        rules,
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that `score_repetition` marks as `kept`, with all columns unchanged."""
    return (
        _with_repetition_metrics(docs, [row_struct()], rules)
        .filter("kept")
        .select("row.*")
    )


def _with_repetition_metrics(
    docs: DataFrame, passthrough_columns: Sequence[Column | str], rules: RepetitionRules
) -> DataFrame:
    metrics_fn = partial(
        measure_repeats, window=rules.window, min_repeat=rules.min_repeat
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_percent * n_words
    )
    is_repetitive = (col("longest_repeat") > rules.max_repeat) | (
        100 * col("n_covered_words") > rules.max_covered_percent * n_words
    )
    metrics = map_texts(
        docs,
        passthrough_columns,
        [text_or_empty()],
        metrics_fn,
        METRICS_SCHEMA,
        _SLICE_BYTES,
    )
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | is_repetitive)}
    )
