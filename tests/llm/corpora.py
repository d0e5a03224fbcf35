"""Small synthetic corpora and helpers for tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_id",
        "row_check",
        "address",
        "data",
        "digest",
        "kept",
        "spans",
        "lines",
    ),
    *(
        "n_words",
        "count",
        "copies",
        "block",
        "node",
        "rank",
        "source",
        "_input_0",
        "a.b",
    ),
)


def random_text(seed: int, words: int) -> str:
    """Generate a text of random words in which repeated bigrams are unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghß", k=rng.randint(3, 7))) for _ in range(words)
    )


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (None, None),
        (None, random_text(900, 90)),
        (None, random_text(901, 90)),
        (903, random_text(902, 90)),
        (903, random_text(902, 90)),
        (903, random_text(903, 90)),
        (-1, "漢字 😀\u00a0x\0y"),
        (904, random_text(904, 30_000)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], clashing: bool = True
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).coalesce(3)
    return (
        docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    assert set(row_counts(df, *[f"`{name}`" for name in CONFLICTING_COLUMNS])) == {
        CONFLICTING_COLUMNS
    }


def get_tokenizer_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)
