"""Byte-level BPE encoding over overlapping chunks, and the matching decoder.

A chunk that starts mid-word is initially pre-tokenised incorrectly. However, the split pattern has
no lookbehind, so the result is correct from the first boundary shared with the previous chunk.
Chunks are therefore pre-tokenised in parallel, stitched at those boundaries, and then encoded in
parallel. A text that fits in a single chunk needs no stitching and is not shuffled.

Token ids are packed as little-endian unsigned 32-bit integers, matching the training shard format.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    octet_length,
    posexplode,
    sequence,
    substring,
    when,
)

from tillhouse.functions.columns import literal_column
from tillhouse.llm.corpus import (
    ROW_KEY,
    map_texts,
    overlapping_chunks,
    row_key,
    text_or_empty,
)
from tillhouse.llm.kernels.byte_pairs import (
    CONTEXT_BYTES,
    find_pre_token_boundaries,
    character_classes,
    decode_ids,
    encode_pieces,
    mark_pre_tokens,
)

_SLICE_BYTES = 1 << 19
_DOCUMENT_COLUMNS = [*ROW_KEY, "doc_id", "copies"]

_character_classes = cache(character_classes)


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    chunk_bytes: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, matching tiktoken's output for the full text.

    `ranks` comes from `read_ranks`. There are no special tokens. Chunk sizes only affect how the
    work is distributed, never the token ids. A null or empty text produces no tokens. Every input
    row gets an output row, including duplicate rows and rows with a null or duplicate `doc_id`.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 2 * CONTEXT_BYTES <= overlap <= chunk_bytes:
        raise ValueError(
            f"the overlap must be from {2 * CONTEXT_BYTES} bytes to a whole chunk"
        )
    sc = docs.sparkSession.sparkContext
    char_classes_bc = sc.broadcast(_character_classes())
    encoder_bc = sc.broadcast(
        tiktoken.Encoding(
            "", pat_str="(?s).+", mergeable_ranks=dict(ranks), special_tokens={}
        )
    )
    piece_cache: dict[bytes, bytes] = {}

    def pre_tokenise(chunks: pa.Array) -> list[pa.Array]:
        marks = mark_pre_tokens(chunks, char_classes_bc.value)
        reliable_bytes = overlap - CONTEXT_BYTES
        return [
            marks,
            *[
                find_pre_token_boundaries(marks, start, reliable_bytes)
                for start in (0, chunk_bytes)
            ],
        ]

    def encode_pre_tokenised(texts: pa.Array, marks: pa.Array) -> list[pa.Array]:
        return [encode_pieces(texts, marks, encoder_bc.value, piece_cache)]

    def encode_single_chunk(texts: pa.Array) -> list[pa.Array]:
        return encode_pre_tokenised(
            texts, mark_pre_tokens(texts, char_classes_bc.value)
        )

    data_col = col("data")
    ids_schema = "token_ids binary"
    texts_df = docs.select(
        *row_key(), "doc_id", text_or_empty().cast("binary").alias("data")
    )
    is_long = octet_length(data_col) > chunk_bytes + overlap
    short_docs_df = map_texts(
        texts_df.filter(~is_long),
        ["doc_id"],
        [data_col],
        encode_single_chunk,
        ids_schema,
        _SLICE_BYTES,
    )

    # The shuffle that counts duplicate chunks also spreads a document's chunks across the cluster.
    exploded_chunks = posexplode(
        overlapping_chunks(data_col, chunk_bytes, overlap)
    ).alias("chunk", "data")
    chunks_df = texts_df.filter(is_long).select(*ROW_KEY, "doc_id", exploded_chunks)
    chunks_df = chunks_df.groupBy(chunks_df.columns).agg(
        count("*").cast("int").alias("copies")
    )
    boundaries_schema = "marks binary, head array<int>, tail array<int>"
    pre_tokenised_df = map_texts(
        chunks_df, chunks_df.columns, [data_col], pre_tokenise, boundaries_schema
    )
    segments_df = _trim_chunk_overlaps(
        pre_tokenised_df, chunk_bytes, overlap
    ).repartition(*ROW_KEY, "chunk")
    encoded_df = map_texts(
        segments_df,
        [*_DOCUMENT_COLUMNS, "chunk"],
        [data_col, col("marks")],
        encode_pre_tokenised,
        ids_schema,
        _SLICE_BYTES,
    )
    reassembled_df = encoded_df.groupBy(_DOCUMENT_COLUMNS).agg(
        _concat_chunks("token_ids")
    )
    long_docs_df = reassembled_df.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return short_docs_df.unionByName(long_docs_df.select("doc_id", "token_ids"))


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace the `decoded` column with the concatenated bytes of each row's `token_ids`.

    The column is binary because a truncated token sequence may end mid-character. Null `token_ids`
    decode to empty bytes, and an id missing from `ranks` fails the job.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(vocab)
    return map_texts(
        encoded_df,
        [literal_column(name) for name in encoded_df.drop("decoded").columns],
        [coalesce("token_ids", lit(b""))],
        lambda packed_ids: [decode_ids(packed_ids, vocab_bc.value)],
        "decoded binary",
    )


def _trim_chunk_overlaps(chunks_df: DataFrame, step: int, overlap: int) -> DataFrame:
    """Trim the overlaps from pre-tokenised chunks, leaving segments of complete pre-tokens.

    If adjacent chunks share no boundary, a single pre-token spans their overlap. Both are then
    trimmed at the midpoint of the overlap and concatenated into one segment.
    """
    chunk_window = Window.partitionBy(ROW_KEY).orderBy("chunk")
    shared_boundary = array_min(array_intersect(lag("tail").over(chunk_window), "head"))
    start = when(col("chunk") == 0, 0).otherwise(coalesce("seam", lit(overlap // 2)))
    end = step + lead(start, default=overlap).over(chunk_window)
    trimmed_cols = {
        name: substring(name, start + 1, end - start) for name in ("data", "marks")
    }
    return (
        chunks_df.withColumn("seam", shared_boundary)
        .withColumns({**trimmed_cols, "stretch": count("seam").over(chunk_window)})
        .groupBy(*_DOCUMENT_COLUMNS, "stretch")
        .agg(_concat_chunks("data"), _concat_chunks("marks"))
        .withColumnRenamed("stretch", "chunk")
    )


def _concat_chunks(col_name: str) -> Column:
    return expr(f"listagg({col_name}) WITHIN GROUP (ORDER BY chunk)").alias(col_name)
