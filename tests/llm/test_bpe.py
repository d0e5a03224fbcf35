from __future__ import annotations

import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    row_counts,
    create_documents_df,
    edge_case_documents,
    get_tokenizer_path,
)
from tillhouse.llm.bpe import decode, encode
from tillhouse.llm.kernels.byte_pairs import (
    SPLIT_PATTERN,
    character_classes,
    mark_pre_tokens,
)
from tillhouse.llm.vocabulary import read_ranks

CHARACTER_CLASSES = character_classes()
TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    "ve",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "é",
    "漢",
    "😀",
    "1",
    "!",
]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def chunk_boundary_documents() -> list:
    """Return documents with chunk boundaries inside contractions, characters and whitespace.

    Also includes pre-tokens that span many chunks.
    """
    rng = random.Random(3)
    texts = [
        "".join(
            fragment * rng.choice([1] * 12 + [9, 70])
            for fragment in rng.choices(TEXT_FRAGMENTS, k=size)
        )
        for size in range(0, 600, 3)
    ]
    texts += ["a" * 1000, " " * 333 + "x", "<|endoftext|>", "\U000323b0x\x1c \x85 1"]
    return [*enumerate(texts), *edge_case_documents()]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_pre_tokenization_matches_split_regex(texts):
    for text, start_mask in zip(
        texts, mark_pre_tokens(pa.array(texts), CHARACTER_CLASSES).to_pylist()
    ):
        pre_tokens = [token.encode() for token in regex.findall(SPLIT_PATTERN, text)]
        assert start_mask == b"".join(
            b"\1".ljust(len(token), b"\0") for token in pre_tokens
        )


@pytest.mark.parametrize("sizes", [(37, 32), ()], ids=["tiny chunks", "default chunks"])
def test_encoding_matches_tiktoken_and_round_trips(spark, sizes):
    ranks = read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = chunk_boundary_documents()
    assert row_counts(
        decode(encode(create_documents_df(spark, rows), ranks, *sizes), ranks)
    ) == Counter(
        (
            doc_id,
            pack_token_ids(reference.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


def test_encoding_with_json_vocabulary_matches_hf_tokenizers(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    reference = Tokenizer.from_file(str(path))
    reference.encode_special_tokens = True
    rows = chunk_boundary_documents()
    assert row_counts(
        encode(create_documents_df(spark, rows), read_ranks(path))
    ) == Counter(
        (
            doc_id,
            pack_token_ids(reference.encode(text or "", add_special_tokens=False).ids),
        )
        for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark):
    ranks = {b"\xc3": 0, b"\xa9": 1, b"x": 3}
    rows = [
        (pack_token_ids([3, 0]), "old"),
        (pack_token_ids([0, 1]), "old"),
        (None, "old"),
    ]
    encoded_df = spark.createDataFrame(rows, "token_ids binary, decoded string")
    assert [row.decoded for row in decode(encoded_df, ranks).collect()] == [
        b"x\xc3",
        b"\xc3\xa9",
        b"",
    ]
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode(
            spark.createDataFrame([(pack_token_ids([2]),)], "token_ids binary"), ranks
        ).collect()


def test_handles_empty_input(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    assert decode(encode(create_documents_df(spark, []), ranks), ranks).collect() == []
