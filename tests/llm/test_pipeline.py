from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    row_counts,
    create_documents_df,
    edge_case_documents,
    random_text,
    get_tokenizer_path,
)
from tillhouse.llm.steps import stored

EDGE_CASE_TEXTS = {
    1: None,
    2: "",
    3: " \n",
    4: random_text(4, 60),
    None: random_text(5, 60),
}


def create_docs_with_nulls_and_duplicates(spark):
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    return create_documents_df(
        spark, [*EDGE_CASE_TEXTS.items(), (4, EDGE_CASE_TEXTS[4])]
    ).withColumns(null_columns)


def test_each_stage_removes_only_targeted_content(spark):
    passage = random_text(9, 51)
    rows = [
        (1, random_text(1, 200)),
        (2, random_text(1, 200).replace(" ", "\n")),
        (3, random_text(1, 199) + " changed"),
        (4, f"{random_text(4, 100)}4 {passage}"),
        (5, f"{passage} 5{random_text(5, 100)}"),
        (6, "again and " * 100),
        *edge_case_documents(),
    ]
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    dropped_ids = {}
    for name, stage in STAGES[:-1]:
        cleaned_df = stored(stage(spark, docs, ""))
        assert cleaned_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in row_counts(docs, "doc_id")
            - row_counts(cleaned_df, "doc_id")
        }
        docs = cleaned_df
    assert list(dropped_ids.values()) == [
        {6, 900, 901, 902, None, -1},
        {2, 903},
        {3},
        set(),
    ]
    assert_extra_columns_unchanged(docs)
    modified_rows = set(row_counts(docs, "doc_id", "text")) - set(rows)
    assert modified_rows == {
        (4, f"{random_text(4, 100)}4 "),
        (5, f" 5{random_text(5, 100)}"),
    }
    assert docs.filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    expected = Counter(
        i for row in docs.collect() for i in (*tokenizer.encode(row.text).ids, 2)
    )
    sequences = STAGES[-1][1](spark, docs, "").collect()
    assert (
        Counter(np.frombuffer(b"".join(row.token_ids for row in sequences), "<u4"))
        == expected
    )
    assert max(row.n_tokens for row in sequences) == 1024


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [4, 4, None]),
        ("exact_dedup", [1, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("suffix_array_dedup", [1, 2, 3, None]),
    ],
)
def test_each_cleaning_stage_handles_nulls_and_duplicates_in_isolation(
    spark, stage, kept
):
    docs = create_docs_with_nulls_and_duplicates(spark)
    result_df = dict(STAGES)[stage](spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    expected = Counter((doc_id, EDGE_CASE_TEXTS[doc_id], None) for doc_id in kept)
    assert row_counts(result_df, "doc_id", "text", "lang") == expected


def test_packing_includes_every_input_row(spark):
    sequences = dict(STAGES)["packing"](
        spark, create_docs_with_nulls_and_duplicates(spark), ""
    ).collect()
    chunks = [chunk for row in sequences for chunk in zip(row.doc_ids, row.lengths)]
    assert Counter(doc_id for doc_id, _ in chunks) == Counter([*EDGE_CASE_TEXTS, 4])
    assert {(1, 1), (2, 1)} <= set(chunks)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_documents_df(spark, [], clashing=False).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run(spark, str(tmp_path)).collect() == []
