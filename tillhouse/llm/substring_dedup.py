"""Exact deduplication of long substrings in a corpus, using sharded suffix arrays.

The problem is from Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
A corpus-wide suffix array doesn't fit on one machine, and arbitrary sharding misses cross-shard
repeats. The data is therefore partitioned by content: texts are split into overlapping fragments
whose windows share an anchor, and fragments are sharded by anchor. Identical windows are always
co-located, so each shard's suffix array, built by induced sorting, finds them exactly.

Three optimizations keep shards small and limit skew. Fragments whose anchor occurs only once can't
repeat and are filtered out. Identical fragments are deduplicated and shuffled once, with a count.
Fragments with a hot anchor are split again using longer anchors, up to the full window width. A
duplicated fragment is a repeat in its entirety, so its suffixes are sorted only if a fragment
without duplicates shares its anchor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    between,
    overlapping_chunks,
    evaluate_once,
    row_key,
    row_struct,
    text_or_empty,
)
from tillhouse.llm.kernels.fragments import (
    FRAGMENTS_SCHEMA,
    REPEATS_SCHEMA,
    SECTION_BYTES,
    cut_fragments,
    find_repeats,
    keep_dense,
)
from tillhouse.llm.steps import get_shuffle_partitions, stored
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import temporary_folder

_DIGEST_COLUMNS = ["digest_high", "digest_low"]

# An anchor with more distinct fragments than this is treated as a hot key.
_FRAGMENTS_PER_ANCHOR = 1024

# Passages rarely average fewer bytes per word than this. Texts containing one get a second pass.
_TYPICAL_WORD_BYTES = 4


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Remove repeats and return each row's `doc_id`, `n_bytes`, removed `spans` and `remaining` bytes.

    A UTF-8 byte is removed if it falls within a substring of length `min_bytes` that also occurs
    elsewhere, in the same or another document. All occurrences are removed, and matches never cross
    document boundaries. Spans are maximal and sorted, with a zero-based `start` and exclusive `end`.

    If `passage_words` is set, an extra `passages` column lists repeated passages with more than that
    many words, regardless of byte length. They are detected as in `drop_repeated_passages`, but are
    only reported.

    Null text is treated as empty. Duplicate rows count as repeats regardless of id, and rows with
    null or duplicate ids each get their own result. Texts are searched in chunks, so they can be any
    length. Other columns are ignored, and empty input returns an empty result.
    """
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")

    def filter_long_passages(data: Column) -> Column:
        return F.filter(
            "passages", lambda span: _count_words(data, span) > passage_words
        )

    spans = _find_repeated_spans(_prepare_texts(docs, min_bytes), min_bytes)
    extra_cols = []
    if passage_words:
        passage_spans = _find_passage_spans(
            docs, _TYPICAL_WORD_BYTES * passage_words, passage_words
        )
        spans = spans.join(
            passage_spans.withColumnRenamed("spans", "passages"), ROW_KEY, "full"
        )
        extra_cols = [evaluate_once("data", filter_long_passages).alias("passages")]
    return _with_spans(docs.select("doc_id", "text"), spans).select(
        "row.doc_id",
        octet_length("data").cast("long").alias("n_bytes"),
        "spans",
        _remaining_bytes().cast("binary").alias("remaining"),
        *extra_cols,
    )


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, max_words: int = 50, max_bytes: int = 399
) -> DataFrame:
    """Remove long repeated passages from `text` and drop rows that lose all their words.

    Passages are the spans from `remove_repeated_bytes`, trimmed to character boundaries. A passage
    within both `max_words` and `max_bytes` is considered a common phrase and is kept. Other columns,
    and null or empty texts, are returned unchanged.

    A run of short words can exceed `max_words` in fewer than `min_bytes`. To avoid missing these
    repeats, such texts get a second pass using the minimum byte length for that many words.
    """
    if max_words < 1 or max_bytes + 1 < min_bytes:
        raise ValueError(
            "max_words must be positive, and max_bytes at least min_bytes - 1"
        )

    def is_long(data: Column, span: Column) -> Column:
        return (span["end"] - span["start"] > max_bytes) | (
            _count_words(data, span) > max_words
        )

    def get_spans_to_remove(data: Column) -> Column:
        return transform(
            F.filter("spans", partial(is_long, data)), partial(_narrow_span, data)
        )

    is_unchanged = size("spans") == 0
    return (
        _with_spans(docs, _find_passage_spans(docs, min_bytes, max_words))
        .withColumn("spans", evaluate_once("data", get_spans_to_remove))
        .withColumn(
            "text", when(is_unchanged, col("row.text")).otherwise(_remaining_bytes())
        )
        .filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _count_words(data: Column, span: Column) -> Column:
    passage = substring(data, span["start"] + 1, span["end"] - span["start"])
    return regexp_count(passage.cast("string"), lit(WORD_PATTERN))


def _narrow_span(data: Column, span: Column) -> Column:
    start = _find_char_boundary(data, span["start"], 1)
    end = _find_char_boundary(data, span["end"], -1)
    return struct(start.alias("start"), end.alias("end"))


def _find_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in `data`, scanning from `offset` in `direction`."""
    offsets = [offset + direction * distance for distance in range(4)]
    continuation_flags = [
        substring(data, pos + 1, 1).between(b"\x80", b"\xbf") for pos in offsets
    ]
    return coalesce(
        *[when(~flag, pos) for flag, pos in zip(continuation_flags, offsets)], offset
    )


def _remaining_bytes() -> Column:
    def get_remaining_segments(data: Column) -> Column:
        def extract_segment(position: Column, length: Column) -> Column:
            return substring(data, position, length).cast("string")

        return between(
            col("spans.start"), col("spans.end"), octet_length(data), extract_segment
        )

    return array_join(evaluate_once("data", get_remaining_segments), "")


def _prepare_texts(docs: DataFrame, width: int) -> DataFrame:
    return docs.select(
        *row_key(),
        lit(1).cast("long").alias("copies"),
        text_or_empty().cast("binary").alias("data"),
    ).filter(octet_length("data") >= width)


def _find_repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return the maximal `spans` in each text that are covered by repeats of `width` bytes."""
    if width < 2:
        raise ValueError("a repeat must be at least two bytes long")
    anchor_widths = sorted({max(width // 4, 1), width - width // 16, width})
    with temporary_folder(texts.sparkSession) as scratch_dir:
        return stored(
            _merge_spans(
                _find_repeated_windows(texts, width, anchor_widths, scratch_dir)
            )
        )


def _find_passage_spans(docs: DataFrame, width: int, words: int) -> DataFrame:
    """Return spans covering all repeats of `width` bytes, plus shorter ones over `words` words."""
    spans = _find_repeated_spans(_prepare_texts(docs, width), width)
    min_width = 2 * words + 1
    texts = _prepare_texts(docs, min_width)
    filter_dense = partial(keep_dense, words=words, width=width)
    with temporary_folder(docs.sparkSession) as scratch_dir:
        dense_texts = stored(texts.mapInArrow(filter_dense, texts.schema), scratch_dir)
        if dense_texts.isEmpty():
            return spans
        all_spans = spans.union(_find_repeated_spans(dense_texts, min_width))
    return stored(_merge_spans(all_spans.select(*ROW_KEY, inline("spans"))))


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document as a `row` struct, with its text as binary `data` and its span arrays."""
    span_cols = spans.drop(*ROW_KEY).columns
    # Spans grow with the corpus but are far smaller than the texts, so use a shuffle hash join to
    # avoid sorting the texts.
    return (
        docs.select(*row_key(), row_struct())
        .join(spans.hint("shuffle_hash"), ROW_KEY, "left")
        .select(
            "row",
            coalesce("row.text", lit("")).cast("binary").alias("data"),
            *[coalesce(name, array()).alias(name) for name in span_cols],
        )
    )


def _find_repeated_windows(
    texts: DataFrame, width: int, anchor_widths: Sequence[int], scratch_dir: str
) -> DataFrame:
    """Return the `start` and `end` of spans covered by repeated windows. Spans may overlap."""
    anchor_width, *longer_widths = anchor_widths
    # Delete the full fragment table before the texts are shuffled.
    with temporary_folder(texts.sparkSession) as fragments_dir:
        fragments = stored(
            _split_into_fragments(texts, width, anchor_width), fragments_dir
        )
        occurrences = F.sum(col("copies") + col("periodic").cast("long")).alias("uses")
        repeated_anchors = (
            fragments.groupBy("anchor")
            .agg(occurrences)
            .filter(col("uses") > 1)
            .select("anchor")
        )
        candidates = stored(
            skew_join(fragments, repeated_anchors, ["anchor"], "semi"), scratch_dir
        )
    distinct_fragments = stored(_deduplicate_fragments(candidates, texts), scratch_dir)

    anchor_counts = distinct_fragments.groupBy("anchor").count()
    hot_anchors = stored(
        anchor_counts.filter(col("count") > _FRAGMENTS_PER_ANCHOR).select("anchor"),
        scratch_dir,
    )
    if longer_widths and not hot_anchors.isEmpty():
        # Recurse on fragments with hot anchors, treating them as texts keyed by their digests.
        hot_fragments = skew_join(
            distinct_fragments, hot_anchors, ["anchor"], "semi"
        ).drop("anchor")
        hot_fragments = stored(
            hot_fragments.withColumnsRenamed(dict(zip(_DIGEST_COLUMNS, ROW_KEY))),
            scratch_dir,
        )
        repeats = _search(
            skew_join(distinct_fragments, hot_anchors, ["anchor"], "anti"), width
        )
        repeats = repeats.union(
            stored(
                _find_repeated_windows(
                    hot_fragments, width, longer_widths, scratch_dir
                ),
                scratch_dir,
            )
        )
    else:
        repeats = _search(distinct_fragments, width)
    return skew_join(candidates, repeats, _DIGEST_COLUMNS, "inner").select(
        *ROW_KEY,
        (col("start") + col("repeat_start")).alias("start"),
        (col("start") + col("repeat_end")).alias("end"),
    )


def _split_into_fragments(texts: DataFrame, width: int, anchor_width: int) -> DataFrame:
    chunks = overlapping_chunks(col("data"), SECTION_BYTES, width - 1)
    return (
        texts.select(*ROW_KEY, "copies", posexplode(chunks).alias("section", "data"))
        .select(
            *ROW_KEY, "copies", (col("section") * SECTION_BYTES).alias("offset"), "data"
        )
        .mapInArrow(
            partial(cut_fragments, width=width, anchor_width=anchor_width),
            FRAGMENTS_SCHEMA,
        )
    )


def _deduplicate_fragments(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct fragment with its total `copies` and `data` from its first occurrence."""
    slices_by_text = (
        fragments.groupBy("anchor", *_DIGEST_COLUMNS, "length")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct(*ROW_KEY, "start")).alias("first"),
        )
        .select("*", "first.*")
        .groupBy(ROW_KEY)
        .agg(
            collect_list(
                struct("anchor", *_DIGEST_COLUMNS, "copies", "start", "length")
            ).alias("cuts")
        )
    )

    def with_data(text: Column, fragment: Column) -> Column:
        data = substring(text, fragment["start"] + 1, fragment["length"])
        return fragment.withField("data", data).dropFields("start", "length")

    source_texts = (
        texts.select(*ROW_KEY, "data")
        .dropDuplicates(ROW_KEY)
        .join(slices_by_text, ROW_KEY)
    )
    extracted_fragments = evaluate_once(
        "data", lambda text: transform("cuts", partial(with_data, text))
    )
    return source_texts.select(inline(extracted_fragments))


def _search(fragments: DataFrame, width: int) -> DataFrame:
    return (
        fragments.select("anchor", *_DIGEST_COLUMNS, "copies", "data")
        .repartition(get_shuffle_partitions(fragments.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(find_repeats, width=width), REPEATS_SCHEMA)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per text."""
    text_window = Window.partitionBy(ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(text_window))
        .groupBy(*ROW_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
