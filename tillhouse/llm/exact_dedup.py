"""Exact deduplication using a tree merge of sorted runs of digests.

Each partition starts with a run of its own documents' digests. In each round it exchanges entries
with a few other partitions and merges what it receives into one sorted run with one entry per
distinct text. A digest's leading bits identify the root partition of its merge tree, and each round
routes the entry to a partition whose id matches the root in the next group of bits. Every partition
is thus the root of one binomial tree, so the load is balanced and no partition holds the whole
table. Duplicates are aggregated in every round, which limits skew: even a text that makes up a
third of the corpus reaches its root as only a few entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tillhouse.llm.corpus import (
    POSITION_BITS,
    ROW_KEY,
    row_address,
    filter_by_row_keys,
    row_key,
    text_or_empty,
)
from tillhouse.llm.steps import get_shuffle_partitions, stored
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import temporary_folder

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# Entries with the same digest are merged only if their length and secondary hash also match.
_DEDUP_KEY = ["digest", "n_bytes", "witness"]


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digest, length and secondary hash."""


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, compare_texts: bool = True
) -> DataFrame:
    """Flag duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `digest` per row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; `digest` is the
    SHA-256 of the normalised text. Each duplicate group keeps exactly one row, the one with the
    smallest id. Null ids sort last, and ties are broken by input order. A null text is treated as
    empty. Other columns are ignored, and empty input returns an empty DataFrame.

    `fan_in` is the number of runs per merge and must be a power of two. With `compare_texts`, each
    group is verified byte for byte at the cost of one shuffle of the texts, and a mismatch raises
    `DigestCollisionError` instead of incorrectly dropping a document.
    """
    return _flag_duplicates(docs, fan_in, compare_texts).drop(
        *ROW_KEY, "n_bytes", "witness"
    )


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, compare_texts: bool = True
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` flags as kept, with all columns unchanged."""
    return filter_by_row_keys(
        docs, _flag_duplicates(docs, fan_in, compare_texts).filter("kept")
    )


def _normalise_whitespace() -> Column:
    return regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " ").alias("text")


def _identity() -> list[Column]:
    return [
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("n_bytes"),
        xxhash64("text").alias("witness"),
    ]


def _flag_duplicates(docs: DataFrame, fan_in: int, compare_texts: bool) -> DataFrame:
    if fan_in < 2 or fan_in & (fan_in - 1):
        raise ValueError("fan_in must be a power of two, and at least 2")
    with temporary_folder(docs.sparkSession) as temp_dir:
        normalised_df = docs.select("doc_id", *row_key(), _normalise_whitespace())
        digests_df = stored(
            normalised_df.select("doc_id", *ROW_KEY, *_identity(), row_address()),
            temp_dir,
        )
        duplicate_groups_df = _merge_sorted_runs(digests_df, fan_in).filter(
            col("size") > 1
        )
        flagged_df = stored(
            skew_join(digests_df, duplicate_groups_df, _DEDUP_KEY, "left").select(
                "doc_id",
                coalesce("first.doc_id", "doc_id").alias("keep_id"),
                coalesce("size", lit(1)).alias("group_size"),
                (coalesce("first.address", "address") == col("address")).alias("kept"),
                *_DEDUP_KEY,
                *ROW_KEY,
            )
        )
        if compare_texts and (
            collision := stored(
                _find_digest_collisions(docs, flagged_df), temp_dir
            ).first()
        ):
            raise DigestCollisionError(
                f"different texts have the digest {collision.digest.hex()}"
            )
    return flagged_df


def _merge_sorted_runs(digests_df: DataFrame, fan_in: int) -> DataFrame:
    """Return one row per distinct text, with its group's `size` and `first` row."""
    partition_bits = max(
        get_shuffle_partitions(digests_df.sparkSession) - 1, 1
    ).bit_length()
    num_partitions = 1 << partition_bits
    digest_prefix = conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
    root_partition = shiftright(digest_prefix, 32 - partition_bits).cast("int")
    runs_df = digests_df.select(
        (shiftright("address", POSITION_BITS) % num_partitions)
        .cast("int")
        .alias("holder"),
        *_DEDUP_KEY,
        struct(isnull("doc_id").alias("nameless"), "doc_id", "address").alias("first"),
        lit(1).alias("size"),
    )
    for shift in range(0, partition_bits, fan_in.bit_length() - 1):
        bits_to_flip = (
            col("holder").bitwiseXOR(root_partition).bitwiseAND((fan_in - 1) << shift)
        )
        runs_df = (
            runs_df.withColumn("holder", col("holder").bitwiseXOR(bits_to_flip))
            .repartitionById(num_partitions, "holder")
            .sortWithinPartitions("holder", *_DEDUP_KEY)
            .groupBy("holder", *_DEDUP_KEY)
            .agg(F.min("first").alias("first"), F.sum("size").alias("size"))
        )
    return runs_df.drop("holder")


def _find_digest_collisions(docs: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Return the duplicate groups that contain more than one distinct normalised text."""
    members_df = (
        flagged_df.filter(col("group_size") > 1)
        .select(*ROW_KEY, *_DEDUP_KEY)
        .distinct()
    )
    texts_df = skew_join(docs.select(*row_key(), "text"), members_df, ROW_KEY, "inner")
    text_counts_df = (
        texts_df.select(*_DEDUP_KEY, _normalise_whitespace())
        .distinct()
        .groupBy(_DEDUP_KEY)
        .count()
    )
    return text_counts_df.filter(col("count") > 1)
