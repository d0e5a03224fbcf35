from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, when

from tests.llm.corpora import row_counts, create_documents_df, edge_case_documents
from tests.support import get_sample_data_dir
from tillhouse.llm import kneser_ney
from tillhouse.llm.kneser_ney import compute_perplexities, train
from tillhouse.llm.perplexity_filter import (
    classify_by_perplexity,
    filter_trusted_documents,
)
from tillhouse.llm.queries import read_table


class ReferenceKneserNeyModel:
    """Recursive, dict-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts: list[str]):
        self.known = {word for text in texts for word in text.split()}
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            n, estimates = Counter(counts.values()), [0]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[order] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            word if word in self.known else "<unk>" for word in text.lower().split()
        ]
        padded = ["<s>", "<s>", *words, "</s>"]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        counts = self.following.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count - discounts[min(ngram_count, 3)] + mass * backoff_prob
        ) / sum(counts.values())

    def perplexity(self, text: str) -> float:
        counts = Counter(self.trigrams(text))
        log_probs = [
            count * math.log(self.probability(ngram)) for ngram, count in counts.items()
        ]
        return math.exp(-sum(log_probs) / counts.total())


def with_language(docs):
    return docs.withColumn("lang", when(col("doc_id") % 2 == 0, "even"))


def test_perplexities_match_reference_model(spark):
    rng = random.Random(8)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(n))
        for n in range(1, 120)
    ]
    reference = ReferenceKneserNeyModel(texts[::2])
    for context in (("w1", "w2"), ("<s>", "<s>"), ("</s>", "</s>")):
        total = sum(
            reference.probability((*context, w))
            for w in (*reference.known, "<unk>", "</s>")
        )
        assert total == pytest.approx(1)

    model = train(create_documents_df(spark, enumerate(texts[::2])))
    texts += ["W1 never Seen", " ".join(f"w{i % 97} w1 w1" for i in range(30_000))]
    scores_df = compute_perplexities(
        with_language(create_documents_df(spark, enumerate(texts))), model, passes=2
    )
    actual = [row.perplexity for row in scores_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-4
    )


@pytest.mark.parametrize("copies", [1, 4100])
def test_vocabulary_includes_rare_words_regardless_of_corpus_size(spark, copies):
    training_texts = ["often " * 1000] * copies + ["twice", "twice", "once"]
    model = train(create_documents_df(spark, enumerate(training_texts)))
    docs = with_language(
        create_documents_df(spark, enumerate(["twice", "once", "never"]))
    )
    scores = compute_perplexities(docs, model, passes=1).orderBy("doc_id").collect()
    seen_twice_ppl, seen_once_ppl, unseen_ppl = (row.perplexity for row in scores)
    assert seen_twice_ppl < seen_once_ppl < unseen_ppl


def test_per_language_thresholds_separate_held_out_documents_by_quality(spark):
    docs, labels_df = (
        read_table(spark, get_sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    trusted_df = filter_trusted_documents(docs, labels_df.where("doc_id % 2 = 0"))
    result_pdf = (
        classify_by_perplexity(docs, trusted_df)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert result_pdf.groupby("lang").kept.mean().between(0.9, 0.91).all()
    assert result_pdf.threshold.nunique() == 4
    assert (result_pdf.kept == (result_pdf.perplexity <= result_pdf.threshold)).all()
    retention_rates = (
        result_pdf[result_pdf.doc_id % 2 == 1].groupby("quality").kept.mean()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.35


def test_keeps_all_non_blank_documents_when_training_set_is_empty(spark):
    result_df = classify_by_perplexity(
        with_language(create_documents_df(spark, edge_case_documents())),
        create_documents_df(spark, []),
        keep_percent=10,
    )
    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in edge_case_documents()
    ]
    assert row_counts(result_df, "doc_id", "n_words", "kept") == Counter(
        (*row, row[1] > 0) for row in word_counts
    )


def test_handles_empty_input(spark):
    empty_df = with_language(create_documents_df(spark, []))
    assert (
        classify_by_perplexity(
            empty_df, create_documents_df(spark, edge_case_documents())
        ).collect()
        == []
    )


def test_trusted_filter_excludes_documents_with_any_bad_or_missing_label(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    docs = create_documents_df(
        spark, [(doc_id, "text") for doc_id in (None, 1, 2, 3, 4, 5)]
    )
    assert row_counts(filter_trusted_documents(docs, labels_df), "doc_id") == {(1,): 1}


def test_perplexities_match_reference_when_vocabulary_exceeds_code_book(
    spark, monkeypatch
):
    rng = random.Random(9)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(n))
        for n in range(1, 90)
    ]
    monkeypatch.setattr(kneser_ney, "_CODED_WORDS", 5)
    model = train(create_documents_df(spark, enumerate(texts[::2])))
    reference = ReferenceKneserNeyModel(texts[::2])
    assert 0 < len(model.code_book.value[0]) <= 5
    scores_df = compute_perplexities(
        with_language(create_documents_df(spark, enumerate(texts))), model, passes=1
    )
    actual = [row.perplexity for row in scores_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-4
    )


def test_model_size_is_under_12_bytes_per_training_word(spark):
    rng = random.Random(10)
    texts = [
        " ".join(f"w{rng.randrange(20_000)}" for _ in range(1000)) for _ in range(100)
    ]
    shards_df = train(create_documents_df(spark, enumerate(texts))).shards
    assert (
        shards_df.select(F.sum(length(coalesce("packet", "words")))).first()[0]
        < 12 * 100_000
    )
