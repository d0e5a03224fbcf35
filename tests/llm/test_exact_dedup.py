from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    row_counts,
    create_documents_df,
    edge_case_documents,
)
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    collect_records,
    run_duckdb_query,
)
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillhouse.llm.queries import exact_duplicate_groups
from tillhouse.sql import load_sql

ROWS = [
    *[(500 - i, "hot" if i % 3 == 0 else f"text {i % 50}") for i in range(300)],
    *enumerate(["a b", "a \t\r\n b", "a\vb", " a b", "a b ", "A b", "a\u00a0b"]),
    (None, "hot"),
    *edge_case_documents(),
]


def brute_force_duplicates() -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, doc_ids[0], len(doc_ids), rank == 0, sha256(text.encode()).digest())
        for text, doc_ids in ids_by_text.items()
        for rank, doc_id in enumerate(doc_ids)
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 4), (7, 2), (19, 4)])
def test_matches_brute_force_across_partition_counts_and_fan_ins(
    spark, configure, partitions, fan_in
):
    configure({"spark.sql.shuffle.partitions": partitions})
    assert (
        row_counts(find_exact_duplicates(create_documents_df(spark, ROWS), fan_in))
        == brute_force_duplicates()
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    deduped_df = drop_exact_duplicates(create_documents_df(spark, ROWS))
    assert row_counts(deduped_df, "doc_id") == Counter(
        row[:1] for row in brute_force_duplicates() if row[3]
    )
    assert_extra_columns_unchanged(deduped_df)


def test_breaks_ties_by_input_order(spark):
    docs = spark.range(0, 400, numPartitions=40).selectExpr(
        "id % 5 AS doc_id", "string(id % 5) AS text", "map('delivery', id) AS tags"
    )
    deduped_df = drop_exact_duplicates(docs)
    assert row_counts(deduped_df, "doc_id", "tags.delivery") == Counter(
        (i, i) for i in range(5)
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    docs = create_documents_df(spark, [(1, "ab"), (2, "cd"), (3, "ab")])
    _, length, checksum = exact_dedup._identity()
    constant_digest = lit(b"same").alias("digest")
    monkeypatch.setattr(
        exact_dedup, "_identity", lambda: [constant_digest, length, checksum]
    )
    assert set(row_counts(find_exact_duplicates(docs), "doc_id", "keep_id")) == {
        (1, 1),
        (2, 2),
        (3, 1),
    }
    checksum = lit(0).alias("witness")
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(docs)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_corpus(spark):
    sf_dir = get_sample_data_dir("sf0.01")
    expected = run_duckdb_query(load_sql("exact_duplicate_groups"), sf_dir)
    assert_same_rows(collect_records(exact_duplicate_groups(spark, sf_dir)), expected)
