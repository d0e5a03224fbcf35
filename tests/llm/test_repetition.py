from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections import Counter

from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    row_counts,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from tillhouse.llm.corpus import WORD_PATTERN
from tillhouse.llm.repetition import drop_repetitive, score_repetition

METRIC_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines"),
    *("n_repeat_words", "n_covered_words", "longest_repeat"),
)


def count_covered_words(words: list[str], width: int) -> int:
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    ngram_counts = Counter(ngrams)
    return len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(width)
        }
    )


def brute_force_metrics(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    longest_repeat = bisect_left(
        range(1, 200), True, key=lambda width: not count_covered_words(words, width)
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    counts = len(words), len("".join(words)), n_symbols, len(lines) - len(set(lines))
    return (
        *counts,
        count_covered_words(words, 3),
        count_covered_words(words, 10),
        longest_repeat,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(4)
    parts = ["a ", "b\n", "é# ", "c\t", "a b c d e f ", "\n", "x\u00a0", " "]
    texts = ["".join(rng.choices(parts, k=size)) for size in range(150)] + ["a " * 150]
    rows = [*enumerate(texts), *edge_case_documents()]
    actual = row_counts(
        score_repetition(create_documents_df(spark, rows)), "doc_id", *METRIC_COLUMNS
    )
    assert actual == Counter(
        (doc_id, *brute_force_metrics(text or "")) for doc_id, text in rows
    )


def test_filter_thresholds_at_boundary_values(spark):
    def make_text_with_repeat(repeat_length: int, words: int) -> str:
        return " ".join(
            [
                random_text(1, repeat_length),
                random_text(2, words - 2 * repeat_length),
                random_text(1, repeat_length),
            ]
        )

    cases = [
        (random_text(1, 50), False, True),
        (random_text(1, 49), True, False),
        (None, True, False),
        (make_text_with_repeat(15, 100), False, True),
        (make_text_with_repeat(16, 100), False, False),
        (make_text_with_repeat(25, 100), False, False),
        (make_text_with_repeat(26, 100), True, False),
        (make_text_with_repeat(200, 5000), False, True),
        (make_text_with_repeat(201, 5000), False, False),
        ("spam " * 200_000, True, False),
    ]
    docs_df = create_documents_df(spark, [(i, case[0]) for i, case in enumerate(cases)])
    actual_flags = row_counts(
        score_repetition(docs_df), "doc_id", "base_failed", "kept"
    )
    assert actual_flags == Counter((i, *case[1:]) for i, case in enumerate(cases))
    filtered_df = drop_repetitive(docs_df)
    assert row_counts(filtered_df, "text") == Counter(
        (text,) for text, _, should_keep in cases if should_keep
    )
    assert_extra_columns_unchanged(filtered_df)


def test_empty_input(spark):
    assert score_repetition(create_documents_df(spark, [])).collect() == []
