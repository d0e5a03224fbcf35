from __future__ import annotations

import random
import struct
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    row_counts,
    create_documents_df,
    edge_case_documents,
)
from tillhouse.llm import packing
from tillhouse.llm.least_squares import fit_nnls
from tillhouse.llm.pack_plan import best_fit_decreasing, plan_patterns
from tillhouse.llm.packing import assemble_sequences, split_into_pieces, pack


def pack_token_ids(token_ids) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def count_sequences(plan) -> int:
    return sum(pattern.repeats for pattern in plan)


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    columns = rng.integers(0, 120, (150 + 100 * seed, 3))
    target = rng.pareto(1, 120) * 100
    matrix = np.array([np.bincount(column, minlength=120)[1:] for column in columns]).T
    weights = fit_nnls(columns, target, tolerance=1e-6)
    gradient = matrix.T @ (target[1:] - matrix @ weights)
    assert weights.min() >= 0 and np.count_nonzero(weights) < 120
    assert gradient.max() < 1e-2 and np.abs(gradient[weights > 0]).max() < 1e-2


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20) | st.integers(1, 10**11)))
def test_plan_matches_length_histogram(histogram):
    planned_counts = Counter()
    for length_counts, repeats, free_capacity in plan_patterns(histogram, 32):
        assert (
            sum(length * count for length, count in length_counts.items())
            == 32 - free_capacity
            <= 32
        )
        planned_counts.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert planned_counts == histogram


def test_pattern_plan_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = {40: 600, 30: 1200}
    assert count_sequences(plan_patterns(histogram, 100)) == 600
    assert count_sequences(best_fit_decreasing(histogram, 100)) == 700


@pytest.mark.parametrize("broadcast_shifts", [0, 10_000])
def test_documents_can_be_reconstructed_from_sequence_offsets(
    spark, monkeypatch, broadcast_shifts
):
    monkeypatch.setattr(packing, "_BROADCAST_SHIFTS", broadcast_shifts)
    rng = random.Random(5)
    doc_lengths = [
        0,
        63,
        64,
        127,
        20_000,
        *[5] * 200,
        *[rng.randrange(150) for _ in range(400)],
    ]
    tokenized_docs = [rng.choices(range(3, 60_000), k=length) for length in doc_lengths]
    rows = [
        (i, pack_token_ids(token_ids) or None)
        for i, token_ids in enumerate(tokenized_docs)
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids binary")
    packed_df = pack(split_into_pieces(encoded_df, 64, end_id=2), 64)
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    reconstructed = [b""] * len(tokenized_docs)
    for chunk in sorted(packed_df.collect()):
        assert 4 * chunk.start == len(reconstructed[chunk.doc_id])
        assert chunk.length == 64 or chunk.piece == 0
        sequence = sequences_by_id[chunk.sequence_id]
        assert chunk.doc_id in sequence.doc_ids
        reconstructed[chunk.doc_id] += sequence.token_ids[4 * chunk.offset :][
            : 4 * chunk.length
        ]
    assert reconstructed == [
        pack_token_ids([*token_ids, 2]) for token_ids in tokenized_docs
    ]
    assert all(
        len(row.token_ids) == 4 * row.n_tokens <= 4 * 64
        for row in sequences_by_id.values()
    )
    assert len(sequences_by_id) <= 1.01 * (sum(doc_lengths) + len(doc_lengths)) / 64


def test_assigns_unique_positions_to_edge_case_rows(spark):
    chunks_df = create_documents_df(spark, edge_case_documents()).withColumns(
        {"length": lit(2), "offset": lit("")}
    )
    packed_df = pack(chunks_df, 4)
    assert row_counts(packed_df, "doc_id", "text") == Counter(edge_case_documents())
    assert sorted(row_counts(packed_df, "sequence_id", "offset")) == [
        divmod(2 * i, 4) for i in range(11)
    ]
    assert_extra_columns_unchanged(packed_df)


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack(spark.range(1).select(lit(length).cast("long").alias("length")), 4)


def test_handles_empty_input(spark):
    assert pack(spark.range(0).toDF("length"), 4).collect() == []
