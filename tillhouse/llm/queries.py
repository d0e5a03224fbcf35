"""Queries that run each operator with production settings on a directory of corpus tables.

Results contain counts and digests instead of texts and token ids, so they are small enough to
retain for every run and to compare between runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    crc32,
    equal_null,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from tillhouse.llm import bpe
from tillhouse.llm.boilerplate import drop_boilerplate_lines
from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.kernels.byte_pairs import ID_BYTES
from tillhouse.llm.kernels.minhash import SimilarityConfig
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.markup import extract_visible_text
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.packing import split_into_pieces, pack
from tillhouse.llm.perplexity_filter import (
    classify_by_perplexity,
    filter_trusted_documents,
)
from tillhouse.llm.repetition import score_repetition
from tillhouse.llm.sharding import shuffle_into_shards
from tillhouse.llm.substring_dedup import remove_repeated_bytes
from tillhouse.llm.vocabulary import read_ranks

SHARDS = 8
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remove_page_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and drop lines found on over 1% of its site's pages."""
    pages = read_table(spark, data_dir, "pages")
    return drop_boilerplate_lines(
        pages.select("page_id", "url", extract_visible_text("html").alias("text"))
    )


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences whose text or notice appears in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def check_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks = _load_ranks("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        (octet_length("token_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def evaluate_repetition_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    scores = score_repetition(read_table(spark, data_dir, "documents"))
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    maximal_repeat_columns = ["n_covered_words", "longest_repeat"]
    return scores.select(
        "doc_id", *base_columns, "base_failed", "kept", *maximal_repeat_columns
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is kept."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def build_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into shards of equal row count.

    `size` includes a separator byte. `grown_shard` is null because adding a shard requires a
    reshuffle.
    """
    text_bytes = text_or_empty().cast("binary")
    return shuffle_into_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def find_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes; return per-document counts and a digest of what remains.

    `n_passage_bytes` counts the bytes in repeated passages of over 50 words, removed or not.
    """

    def sum_span_lengths(spans_column: str) -> Column:
        lengths = transform(spans_column, lambda span: span["end"] - span["start"])
        return aggregate(lengths, lit(0).cast("long"), lambda a, b: a + b)

    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_bytes(docs, min_bytes=400, passage_words=50).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
        sum_span_lengths("passages").alias("n_passage_bytes"),
    )


def evaluate_perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag from a model trained on trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    return classify_by_perplexity(
        docs, filter_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams and flag the one to keep."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
    return groups.withColumn("kept", equal_null("doc_id", "component_id"))


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents, append the EOS token and split them into pieces that fit a sequence."""
    encoded = bpe.encode(docs, _load_ranks("byte_bpe_50k.json", tokenizer_dir))
    return split_into_pieces(encoded, SEQUENCE_TOKENS, EOS_TOKEN_ID)


def build_packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence, offset and token id checksum of each document piece."""
    pieces = build_training_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack(checksummed, SEQUENCE_TOKENS)


def _load_ranks(filename: str, tokenizer_dir: str | None) -> dict[bytes, int]:
    return read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))
