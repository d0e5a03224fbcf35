"""A sharded, interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

The model grows with the training corpus and is never collected to the driver. For scoring, each
block of documents sends its n-grams to the shards that hold their counts and receives partial sums.
Words are identified by their hashes. A bounded codebook of the most frequent words is broadcast so
that they can be shuffled as short codes; codebook membership does not affect any probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    asc_nulls_first,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import row_address, text_or_empty
from tillhouse.llm.kernels import trigrams
from tillhouse.llm.kernels.packets import PACKETS_SCHEMA
from tillhouse.llm.kernels.trigrams import answer, ask, count_trigrams, encode
from tillhouse.llm.steps import get_shuffle_partitions, stored
from tillhouse.sources.scratch import temporary_folder

# Each task holds one shard in memory, so the shard count scales with the training corpus.
_WORDS_PER_SHARD = 2_000_000

_CODED_WORDS = 500_000

# Shards are built and queried in several passes; each frees its shuffle data before the next.
_SHARD_BUILD_PASSES = 2
_LOOKUP_PASSES = 3

# Conventional discounts for counts of 1, 2 and 3+, used when there is too little text to estimate.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class TrigramModel(NamedTuple):
    bigram_discounts: np.ndarray
    unseen_probability: float
    shard_count: int
    shards: DataFrame
    code_book: Broadcast
    coded_weights: Broadcast


def train(docs: DataFrame, folder: str | None = None) -> TrigramModel:
    """Train a model on the `text` column and write its shards under `folder` or to scratch space.

    Words are lower-cased and split on ASCII whitespace; each text is treated as one sentence. The
    vocabulary includes every observed word, regardless of frequency or corpus size. An unseen word
    gets only its share of the uniform distribution with which the unigrams are interpolated.
    """
    spark = docs.sparkSession
    with temporary_folder(spark) as scratch_dir:
        with temporary_folder(spark) as staging_dir:
            texts = stored(docs.select(_valid_utf8_text()), staging_dir)
            codebook, total_words = _build_codebook(texts, staging_dir)
            shard_count = max(
                get_shuffle_partitions(spark), total_words // _WORDS_PER_SHARD
            )
            counts = stored(_trigram_counts(texts, codebook, shard_count), scratch_dir)
        discounts = _estimate_discounts(
            counts.groupBy().sum("n1", "n2", "n3", "n4").first()
        )
        pass_dfs = [
            _build_shards(counts, discounts, served)
            for served in _assign_shards_to_passes(shard_count, _SHARD_BUILD_PASSES)
        ]
        shards = reduce(DataFrame.union, [stored(df, folder) for df in pass_dfs])
    with temporary_folder(spark) as scratch_dir:
        word_stats = stored(_compute_word_statistics(shards, shard_count), scratch_dir)
        return _with_lower_orders(shards, shard_count, word_stats, codebook, folder)


def compute_perplexities(
    docs: DataFrame, model: TrigramModel, passes: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `n_words` and `perplexity` (null if it has no words).

    The end token counts as one extra word. All documents are scored, split over `passes` passes that
    each free their disk space before the next. The result doesn't depend on the number of passes.
    """
    texts = docs.select("doc_id", "lang", _valid_utf8_text())
    assigned_pass = pmod(xxhash64("doc_id", octet_length("text")), lit(passes))
    pass_dfs = [
        _score_texts(texts.filter(assigned_pass == pass_id), model)
        for pass_id in range(passes)
    ]
    return reduce(DataFrame.union, pass_dfs)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _estimate_discounts(counts_of_counts: Sequence[int | None]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts n1 to n4."""
    if all(counts_of_counts):
        n = np.array(counts_of_counts, float)
        counts = np.arange(1, 4)
        estimated = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if estimated.min() > 0:
            return np.r_[0, estimated]
    return np.r_[0, _FALLBACK_DISCOUNTS]


def _build_codebook(texts: DataFrame, scratch_dir: str) -> tuple[Broadcast, int]:
    """Return a broadcast codebook of up to `_CODED_WORDS` most frequent words, and the token count."""
    word_counts = texts.mapInArrow(trigrams.count_words, "word long, uses long")
    word_counts = stored(
        word_counts.groupBy("word").agg(F.sum("uses").alias("uses")), scratch_dir
    )
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct word frequencies.
    histogram = (
        word_counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    frequencies, bin_sizes = (column.to_numpy() for column in histogram.columns)
    frequency_cutoff = int(
        frequencies[bin_sizes.cumsum() > _CODED_WORDS].max(initial=0)
    )
    frequent_words = word_counts.filter(col("uses") > frequency_cutoff).toArrow()
    codebook = trigrams.code_book(
        frequent_words["word"].to_numpy(), frequent_words["uses"].to_numpy()
    )
    return texts.sparkSession.sparkContext.broadcast(codebook), int(
        frequencies @ bin_sizes
    )


def _trigram_counts(texts: DataFrame, codebook: Broadcast, count: int) -> DataFrame:
    return (
        texts.mapInArrow(
            lambda batches: count_trigrams(batches, codebook.value, count),
            PACKETS_SCHEMA,
        )
        .repartitionById(count, "shard")
        .mapInArrow(
            trigrams.sum_counts, "packet binary, n1 long, n2 long, n3 long, n4 long"
        )
    )


def _assign_shards_to_passes(count: int, passes: int) -> list[np.ndarray]:
    """Assign `count` shards to passes round-robin, returning one boolean shard mask per pass."""
    return [
        np.arange(count) % passes == pass_id for pass_id in range(min(passes, count))
    ]


def _build_shards(
    counts: DataFrame, discounts: np.ndarray, served: np.ndarray
) -> DataFrame:
    apply_discounts = partial(
        trigrams.discount_counts, discounts=discounts, served=served
    )
    entries = counts.select("packet").mapInArrow(apply_discounts, PACKETS_SCHEMA)
    return entries.repartitionById(len(served), "shard").mapInArrow(
        trigrams.gather_shard, PACKETS_SCHEMA
    )


def _compute_word_statistics(shards: DataFrame, count: int) -> DataFrame:
    """Compute `WORD_STATISTICS_COLUMNS` per `word`, and the `shards` that need its probabilities."""
    stat_columns = trigrams.WORD_STATISTICS_COLUMNS
    stats_schema = ", ".join(f"{name} long" for name in stat_columns)
    return (
        shards.mapInArrow(
            partial(trigrams.word_statistics, shards=count), PACKETS_SCHEMA
        )
        .repartitionById(count, "shard")
        .mapInArrow(
            trigrams.sum_word_statistics,
            f"word long, users array<int>, home int, {stats_schema}",
        )
        .select(
            "word", *stat_columns, array_union("users", array("home")).alias("shards")
        )
    )


def _with_lower_orders(
    shards: DataFrame,
    count: int,
    words: DataFrame,
    codebook: Broadcast,
    folder: str | None,
) -> TrigramModel:
    """Build the model by adding to each shard its words' unigram probabilities and back-off weights."""
    total, followers, n1, n2, n3, n4, predecessors = map(
        col, trigrams.WORD_STATISTICS_COLUMNS
    )
    bigram_histogram, unigram_histogram, n_continuation_words, vocab_size, n_bigrams = (
        words.select(
            array(*map(F.sum, (n1, n2, n3, n4))),
            array(*[count_if(predecessors == k) for k in range(1, 5)]),
            count_if(predecessors > 0),
            F.count("*"),
            F.sum(predecessors),
        ).first()
    )
    bigram_discounts = _estimate_discounts(bigram_histogram)
    _, d1, d2, d3_plus = bigram_discounts.tolist()
    bigram_discount_mass = d1 * n1 + d2 * n2 + d3_plus * (followers - n1 - n2)

    # The uniform distribution covers the vocabulary, the end token and one unseen word.
    unigram_discounts = _estimate_discounts(unigram_histogram)
    unigram_discount_mass = float(
        unigram_discounts[1:]
        @ [*unigram_histogram[:2], n_continuation_words - sum(unigram_histogram[:2])]
    )
    uniform_mass = (unigram_discount_mass or 1) / max(vocab_size, 2)
    discounted_count = predecessors - get(
        lit(unigram_discounts.tolist()), least(predecessors, lit(3)).cast("int")
    )
    word_table = words.select(
        "shards",
        "word",
        "total",
        when(total > 0, bigram_discount_mass / total).otherwise(1.0).alias("back_off"),
        (1 + discounted_count / uniform_mass).alias("lift"),
    )
    shard_tables = word_table.mapInArrow(
        trigrams.deal_words, PACKETS_SCHEMA
    ).repartitionById(count, "shard")
    shard_tables = stored(
        shard_tables.mapInArrow(trigrams.gather_words, "shard int, words binary"),
        folder,
    )
    shards = shards.unionByName(shard_tables, allowMissingColumns=True)
    code_weights = _broadcast_code_weights(
        word_table, trigrams.FIRST_CODE + len(codebook.value[0])
    )
    return TrigramModel(
        bigram_discounts,
        uniform_mass / (n_bigrams or 1),
        count,
        shards,
        codebook,
        code_weights,
    )


def _broadcast_code_weights(word_table: DataFrame, n_codes: int) -> Broadcast:
    """Broadcast each coded word's unigram contribution to the log probability, indexed by code."""
    factor = (col("back_off") * col("lift")).alias("factor")
    coded_words = (
        word_table.filter(col("word").between(0, n_codes - 1))
        .select("word", factor)
        .toArrow()
    )
    weights = np.zeros(n_codes, np.int32)
    weights[coded_words["word"].to_numpy()] = trigrams.quantise_logs(
        np.log(coded_words["factor"].to_numpy())
    )
    return word_table.sparkSession.sparkContext.broadcast(weights)


def _score_texts(texts: DataFrame, model: TrigramModel) -> DataFrame:
    spark = texts.sparkSession
    shard_count = model.shard_count
    unseen_prob = model.unseen_probability
    codebook = model.code_book
    code_weights = model.coded_weights
    doc_schema = (
        f"{texts.drop('text').schema.toDDL()}, n_words long, coded_weight double"
    )
    block_schema = (
        f"documents array<struct<{doc_schema}>>, words binary, loads array<long>"
    )
    with temporary_folder(spark) as scratch_dir:
        blocks = texts.mapInArrow(
            lambda batches: encode(
                batches, codebook.value, code_weights.value, shard_count
            ),
            block_schema,
        )
        blocks = stored(blocks.withColumn("block", row_address()), scratch_dir)
        replica_counts = _compute_replica_counts(blocks, shard_count)
        pass_dfs = [
            _lookup_partial_scores(blocks, replica_counts * served, model)
            for served in _assign_shards_to_passes(shard_count, _LOOKUP_PASSES)
        ]
        block_scores = (
            reduce(DataFrame.union, [stored(df, scratch_dir) for df in pass_dfs])
            .groupBy("block")
            .applyInArrow(trigrams.sum_answers, "block long, weight array<double>")
        )
        scored_blocks = blocks.select("block", "documents").join(block_scores, "block")
        n_words = col("n_words")
        total_weight = col("weight") + col("coded_weight")
        perplexity = when(n_words > 0, exp(-total_weight / (n_words + 1)) / unseen_prob)
        exploded = scored_blocks.select(inline(arrays_zip("documents", "weight")))
        scored_docs = exploded.select("documents.*", "weight").withColumn(
            "perplexity", perplexity
        )
        return stored(scored_docs.drop("weight", "coded_weight"))


def _compute_replica_counts(blocks: DataFrame, count: int) -> np.ndarray:
    """Return the number of partitions across which each shard's requests are spread.

    To mitigate skew from very frequent bigrams, hot shards get several replicas.
    """
    loads = blocks.select(posexplode("loads").alias("shard", "load"))
    loads = loads.groupBy("shard").agg(F.sum("load").alias("load")).toArrow()
    n_requests = np.bincount(loads["shard"].to_numpy(), loads["load"].to_numpy(), count)
    return np.ceil(
        n_requests * (np.count_nonzero(n_requests) / max(2 * n_requests.sum(), 1))
    ).astype(np.int64)


def _lookup_partial_scores(
    blocks: DataFrame, copies: np.ndarray, model: TrigramModel
) -> DataFrame:
    """Return each block's partial scores from the shards with a nonzero replica count in `copies`."""
    requests = blocks.select("block", "words").mapInArrow(
        partial(ask, served=copies > 0), f"{PACKETS_SCHEMA}, block long"
    )
    return _colocate_with_shards(requests, copies, model).mapInArrow(
        partial(
            answer, discounts=model.bigram_discounts, unseen=model.unseen_probability
        ),
        "block long, packet binary",
    )


def _colocate_with_shards(
    requests: DataFrame, copies: np.ndarray, model: TrigramModel
) -> DataFrame:
    """Repartition so that each partition holds one shard replica followed by its requests.

    `copies` is the replica count per shard. The broadcast routing table has one row per shard.
    """
    routing_table = pa.table(
        {
            "shard": np.arange(len(copies)),
            "copies": copies,
            "first": copies.cumsum() - copies,
        }
    ).filter(copies > 0)
    replica_ids = when(isnull("block"), sequence(lit(0), col("copies") - 1)).otherwise(
        array(pmod(xxhash64("block"), "copies"))
    )
    return (
        requests.unionByName(model.shards, allowMissingColumns=True)
        .join(broadcast(requests.sparkSession.createDataFrame(routing_table)), "shard")
        .select("block", "packet", "words", "first", explode(replica_ids).alias("copy"))
        .repartitionById(
            max(int(copies.sum()), 1), (col("first") + col("copy")).cast("int")
        )
        .sortWithinPartitions(asc_nulls_first("block"))
    )
