"""Pipeline that cleans raw documents and packs them into training sequences.

Cheap filters run first to reduce the input to the expensive stages. Document-level deduplication
runs before substring deduplication, because the latter removes every occurrence of a passage.

Every stage processes texts of any length without truncation and returns empty output for empty
input. Results depend only on `doc_id` and `text`: the cleaning stages pass other columns through,
regardless of their names or null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.packing import assemble_sequences, pack
from tillhouse.llm.queries import SEQUENCE_TOKENS, read_table, build_training_chunks
from tillhouse.llm.repetition import drop_repetitive
from tillhouse.llm.steps import stored
from tillhouse.llm.substring_dedup import drop_repeated_passages
from tillhouse.sources.scratch import temporary_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive.

    Null and empty texts count as too short, and texts exactly at a threshold are kept. Rows are
    evaluated independently, so duplicate rows get the same result and IDs may be null.
    """
    return drop_repetitive(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, after collapsing each whitespace run to a single space.

    Keeps the row with the lowest ID (nulls last), breaking ties by input order. Null and empty
    texts are treated as duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Keeps the row with the lowest ID (nulls last), breaking ties by input order. Null and blank
    texts never match another text and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of over 50 words or of 400 bytes, and recompute `n_chars`.

    Every occurrence is removed regardless of ID, so no tie-breaking is needed and duplicate rows
    match each other. Documents with all their words removed are dropped. Null and empty texts pass
    through unchanged.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token IDs and source documents.

    A null or empty text yields only the EOS token, and a long text spans multiple sequences.
    Duplicate rows and null IDs are packed normally. Equal-length chunks are placed in input order.
    """
    return assemble_sequences(pack(build_training_chunks(docs), SEQUENCE_TOKENS))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = [stage for _, stage in STAGES]
    with temporary_folder(spark) as temp_dir:
        for stage in cleaning_stages:
            docs = stored(stage(spark, docs, sf_dir), temp_dir)
        return stored(final_stage(spark, docs, sf_dir))
