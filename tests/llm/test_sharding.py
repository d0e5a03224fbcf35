from __future__ import annotations

from collections import Counter
from math import comb, prod

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    row_counts,
    create_documents_df,
    edge_case_documents,
)
from tests.support import with_transient_task_failures
from tillhouse.llm.kernels.hypergeometric import sample_shuffle_matrix_row
from tillhouse.llm.sharding import shuffle_into_shards, write_shards


def test_separately_sampled_rows_match_row_and_column_sums_at_scale():
    row_sums = np.array([5, 0, 3 * 10**10, 7, 10**10])
    column_sums = np.full(4, 10**10 + 3)
    matrix = np.array(
        [
            sample_shuffle_matrix_row(row, row_sums, column_sums, seed=1)
            for row in range(5)
        ]
    )
    assert matrix.min() >= 0
    assert matrix.sum(axis=1).tolist() == row_sums.tolist()
    assert matrix.sum(axis=0).tolist() == column_sums.tolist()


def test_sampled_row_follows_hypergeometric_distribution():
    row_sums = np.array([2, 3, 4])
    column_sums = np.array([4, 3, 2])
    n_samples = 4000
    observed = Counter(
        tuple(sample_shuffle_matrix_row(1, row_sums, column_sums, seed))
        for seed in range(n_samples)
    )
    expected = {
        row: n_samples * prod(map(comb, column_sums, row)) / comb(9, 3)
        for row in observed
    }
    assert len(observed) == 9
    # 26.1 is the chi-squared critical value for 8 degrees of freedom at p = 0.001.
    assert (
        sum((observed[row] - mean) ** 2 / mean for row, mean in expected.items()) < 26.1
    )


@pytest.mark.parametrize(("size", "shards"), [(0, 3), (2, 8), (1003, 3)])
def test_shards_are_balanced_and_slots_are_contiguous(spark, size, shards):
    rows = shuffle_into_shards(spark.range(size, numPartitions=5), shards).collect()
    assert sorted(row.id for row in rows) == list(range(size))
    assert sorted(row.slot * shards + row.shard for row in rows) == list(range(size))


def test_shuffle_order_is_random_and_stable_across_task_retries(spark):
    input_df = spark.range(4000, numPartitions=3)
    assignments = row_counts(shuffle_into_shards(input_df, 4, seed=1))
    assert np.abs(np.corrcoef(np.array(list(assignments)).T)[0, 1:]).max() < 0.06
    assert (
        row_counts(
            with_transient_task_failures(
                shuffle_into_shards(with_transient_task_failures(input_df), 4, seed=1)
            )
        )
        == assignments
    )
    assert len(row_counts(shuffle_into_shards(input_df, 4, seed=2)) & assignments) < 10


def test_assigns_edge_case_documents_to_shards(spark):
    docs_df = create_documents_df(spark, edge_case_documents()).withColumn(
        "shard", lit("old")
    )
    sharded_df = shuffle_into_shards(docs_df, 2)
    assert row_counts(sharded_df, "doc_id", "text") == Counter(edge_case_documents())
    assert row_counts(sharded_df, "shard") == {(0,): 6, (1,): 5}
    assert_extra_columns_unchanged(sharded_df)


@pytest.mark.parametrize("size", [0, 500])
def test_shard_index_matches_written_files_in_slot_order(spark, tmp_path, size):
    output_dir = tmp_path / "train [1]"
    input_df = spark.range(size, numPartitions=3)
    assignments = Counter()
    for entry in write_shards(input_df, str(output_dir), shards=3, seed=4).collect():
        ids = pq.read_table(output_dir / f"shard={entry.shard}" / entry.file_name)[
            "id"
        ].to_pylist()
        assert len(ids) == entry.n_rows
        assignments.update(
            (i, entry.shard, slot) for slot, i in enumerate(ids, entry.first_slot)
        )
    assert assignments == row_counts(shuffle_into_shards(input_df, 3, seed=4))


def test_write_shards_fails_if_output_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(spark.range(3), str(tmp_path), shards=2)
