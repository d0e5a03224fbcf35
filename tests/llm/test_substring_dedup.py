from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    row_counts,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.kernels.fragments import keep_dense
from tillhouse.llm.queries import find_repeated_substrings
from tillhouse.llm.substring_dedup import drop_repeated_passages, remove_repeated_bytes


def assert_equals_brute_force(spark, rows: list, width: int) -> None:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        remaining = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        expected[doc_id, len(text), spans, remaining] += 1
    actual = remove_repeated_bytes(create_documents_df(spark, rows), width).collect()
    assert (
        Counter((*row[:2], tuple(map(tuple, row.spans)), row[3]) for row in actual)
        == expected
    )


def test_long_repeats_and_edge_case_documents(spark):
    passage = random_text(1, 200).encode("ascii", "ignore").decode()
    long_text = edge_case_documents()[-1][1]
    texts = [
        f"A{passage[:400]}B",
        f"C{passage[:400]}D",
        f"E{passage[500:899]}F",
        f"G{passage[500:899]}H",
        *[random_text(2, 90)[:250], random_text(2, 90)[250:], random_text(2, 90)],
        *["x" * 400, "y" * 401, "ab" * 70_000],
        random_text(3, 80) + " | " + random_text(3, 80),
        long_text.encode()[65_200:65_900].decode(errors="ignore"),
    ]
    assert_equals_brute_force(spark, [*enumerate(texts), *edge_case_documents()], 400)


@pytest.mark.parametrize("width", [2, 13])
def test_short_repeats_in_random_texts(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("aé", k=size)) for size in range(70)]
    assert_equals_brute_force(spark, list(enumerate(texts)), width)


def test_splits_skewed_anchors_without_missing_duplicates(spark, monkeypatch):
    max_group_sizes = []
    original_search = substring_dedup._search

    def search_spy(fragments_df, width):
        max_group_sizes.append(
            max(row_counts(fragments_df, "anchor").values(), default=0)
        )
        return original_search(fragments_df, width)

    monkeypatch.setattr(substring_dedup, "_search", search_spy)
    monkeypatch.setattr(substring_dedup, "_FRAGMENTS_PER_ANCHOR", 5)
    texts = [
        random_text(i, 12)
        + random_text(0, 20)[: 50 + i % 2 * 60]
        + random_text(i + 500, 12)
        for i in range(200)
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), 64)
    assert len(max_group_sizes) == 3 and max(max_group_sizes) <= 5


def test_removes_passages_at_character_boundaries_and_keeps_short_phrases(spark):
    passage = random_text(1, 51)
    phrase = random_text(2, 40)
    cases = [
        (f"one ä{passage}é two", "one äé two"),
        (f"three Ĥ{passage}è four", "three Ĥè four"),
        *[(text, text) for text in (f"1{phrase}2", f"3{phrase}4", "", None)],
    ]
    rows = [*[(7, text) for text, _ in cases], (8, passage + "\n")]
    cleaned_df = drop_repeated_passages(create_documents_df(spark, rows))
    assert row_counts(cleaned_df, "doc_id", "text") == Counter(
        (7, text) for _, text in cases
    )
    assert_extra_columns_unchanged(cleaned_df)


def test_removes_repeated_passages_of_over_fifty_short_words(spark):
    rng = random.Random(0)
    digits = " ".join(rng.choices("0123456789", k=51))
    phrase = " ".join(str(rng.randint(10, 99)) for _ in range(50))
    passage = random_text(1, 60)
    cases = [
        (f"a{digits}b{passage}c", "abc"),
        (f"d{digits}e", "de"),
        (f"f{passage}g", "fg"),
        *[(text, text) for text in (f"h{phrase}i j", f"k{phrase}l m", None)],
    ]
    cleaned_df = drop_repeated_passages(
        create_documents_df(spark, [(7, text) for text, _ in cases])
    )
    assert row_counts(cleaned_df, "text") == Counter((text,) for _, text in cases)


@pytest.mark.parametrize(("words", "width"), [(1, 4), (3, 10), (3, 7), (5000, 9)])
def test_keep_dense_matches_brute_force(words, width):
    rng = random.Random(words)
    texts = [bytes(rng.choices(b"abc \n", k=size % 30)) for size in range(300)]
    batch = pa.record_batch({"data": [b"cut off", *texts]}).slice(1)
    actual = pa.Table.from_batches(keep_dense(iter([batch]), words, width))
    assert actual["data"].to_pylist() == [
        text
        for text in texts
        if any(
            len(text[start : start + width - 1].split()) > words
            for start in range(len(text))
        )
    ]


def test_empty_input(spark):
    assert_equals_brute_force(spark, [], 400)


def test_reports_passages_below_removal_threshold(spark, tmp_path):
    def generate_words(n_words: int, word_length: int) -> str:
        rng = random.Random(n_words * word_length)
        return " ".join(
            "".join(rng.choices("abcdefgh", k=word_length)) for _ in range(n_words)
        )

    # Map each repeated text to its expected (bytes removed, bytes reported).
    cases = {
        generate_words(51, 1): (0, 101),
        generate_words(51, 5): (0, 305),
        generate_words(50, 5): (0, 0),
        generate_words(60, 9): (599, 599),
        generate_words(45, 9): (449, 0),
    }
    rows = [
        (doc_id, f"{delimiter}{text}{delimiter}")
        for doc_id, text in enumerate(cases)
        for delimiter in "XY"
    ]
    create_documents_df(spark, [*rows, (None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = find_repeated_substrings(spark, str(tmp_path))
    assert row_counts(result_df, "doc_id", "n_removed", "n_passage_bytes") == {
        (None, 0, 0): 1,
        **{
            (doc_id, *byte_counts): 2
            for doc_id, byte_counts in enumerate(cases.values())
        },
    }
