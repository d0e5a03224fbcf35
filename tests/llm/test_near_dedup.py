from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    row_counts,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from tillhouse.llm import near_dedup
from tillhouse.llm.kernels.minhash import SimilarityConfig, estimate_jaccard, sketch
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows: list, width: int) -> Counter:
    shingle_sets, labels = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    min_ids = {label: doc_id for doc_id, label in sorted(labeled_ids, reverse=True)}
    return Counter(
        (row[0], len(s), min_ids.get(label))
        for row, s, label in zip(rows, shingle_sets, labels)
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = str(rng.random())
    return " ".join(words)


def test_handles_threshold_boundary_short_texts_and_edge_cases(spark):
    texts = [
        "a b c d e",
        "a b c d e f",
        "g h i j",
        "g h i j k",
        "One",
        "oNE\n",
        "É",
        "é",
        "one one",
    ]
    rows = [
        *enumerate(texts),
        *edge_case_documents(),
        (905, edge_case_documents()[-1][1] + " more"),
    ]
    actual = row_counts(
        find_near_duplicates(
            create_documents_df(spark, rows), SimilarityConfig(shingle_words=2)
        )
    )
    assert actual == brute_force_components(rows, 2)
    assert {(1, 5, 0), (3, 4, 3), (5, 1, 4), (7, 1, 7), (901, 0, 901)} <= set(actual)


def test_components_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_BYTES", 3000)
    monkeypatch.setattr(near_dedup, "_LARGE_COMPONENT", 4)
    rng = random.Random(6)
    texts = [
        apply_random_edits(random_text(seed % 2, 150), 4, rng) for seed in range(60)
    ]
    for _ in range(150):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(1, 5), rng))
    rows = list(enumerate(rng.sample(texts, len(texts))))
    # Short LSH bands produce large buckets in which few members match the leading block.
    components_df = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(bands=16, rows=1)
    )
    assert row_counts(components_df) == brute_force_components(rows, 5)


def test_deduplicates_large_cluster_using_only_leading_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_BYTES", 50_000)
    monkeypatch.setattr(near_dedup, "_open_meetings", None)
    rows = [(i // 2 + 1, f"{random_text(1, 100)} {i}") for i in range(1500)]
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, [*rows, *rows[:4], (0, None)])
    )
    assert row_counts(deduped_df, "doc_id") == {(0,): 1, (1,): 1}
    assert_extra_columns_unchanged(deduped_df)


def test_joins_do_not_fan_out_leading_block_rows(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_BYTES", 50_000)
    original_join = near_dedup.skew_join
    join_row_counts = []

    def spy_join(*args):
        joined_df = original_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(near_dedup, "skew_join", spy_join)
    rows = [(i, f"{random_text(1, 100)} {i}") for i in range(400)]
    assert row_counts(
        find_near_duplicates(create_documents_df(spark, rows)), "component_id"
    ) == {(0,): 400}
    assert max(join_row_counts) <= len(rows) * SimilarityConfig().bands


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("edits", [0, 10, 60, 200])
def test_corrected_jaccard_estimates_are_unbiased(bits, edits):
    config = SimilarityConfig(shingle_words=2, bits=bits)
    rng = random.Random(7)
    pairs = [
        (random_text(seed, 200), apply_random_edits(random_text(seed, 200), edits, rng))
        for seed in range(60)
    ]
    signatures = sketch(pa.array([text for pair in pairs for text in pair]), config)[-1]
    bit_planes = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        60, 2, bits, 64
    )
    shingle_sets = [(shingles(left, 2), shingles(right, 2)) for left, right in pairs]
    expected = [len(left & right) / len(left | right) for left, right in shingle_sets]
    assert (
        abs(
            np.mean(
                estimate_jaccard(bit_planes[:, 0], bit_planes[:, 1], config) - expected
            )
        )
        < 0.015
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
