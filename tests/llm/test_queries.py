"""Validate the queries' columns and digests against the sample documents."""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter
from hashlib import sha256
from urllib.parse import urlsplit

import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpora import row_counts, get_tokenizer_path
from tests.support import get_sample_data_dir, get_final_plan
from tillhouse.llm import queries
from tillhouse.llm.kernels.byte_pairs import SPLIT_PATTERN
from tillhouse.llm.markup import extract_visible_text
from tillhouse.llm.vocabulary import read_ranks


@pytest.fixture(scope="module")
def folder() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_token_digests(spark, folder, texts):
    ranks = read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = {
        doc_id: encoding.encode_ordinary(text) for doc_id, text in texts.items()
    }
    assert set(row_counts(queries.check_token_round_trip(spark, folder))) == {
        (
            i,
            len(token_ids[i]),
            sha256(pack_token_ids(token_ids[i])).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for i, text in texts.items()
    }


def test_shard_manifest(spark, folder, texts):
    rows = queries.build_shard_manifest(spark, folder).collect()
    assert sorted(row.slot * 8 + row.shard for row in rows) == list(range(len(texts)))
    assert {row[:4] for row in rows} == {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    }


def test_packing_manifest(spark, folder, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    token_ids = {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in texts.items()
    }
    seq_lengths = {}
    for row in (
        queries.build_packing_manifest(spark, folder).orderBy("offset").collect()
    ):
        assert row.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[row.doc_id][row.start :][: row.length])
        )
        assert row.offset == seq_lengths.get(row.sequence_id, 0)
        seq_lengths[row.sequence_id] = row.offset + row.length
    assert (
        sum(seq_lengths.values())
        == sum(map(len, token_ids.values()))
        >= 0.995 * 1024 * len(seq_lengths)
    )
    assert max(seq_lengths.values()) == 1024


def test_detects_licenses_without_shuffle_or_python_udfs(spark, folder, texts, capsys):
    licenses_df = queries.detect_document_licenses(spark, folder)
    assert not re.search("Exchange|Python|Arrow", get_final_plan(licenses_df, capsys))
    notice = "Licensed under CC BY-NC 4.0."
    expected = {doc_id for doc_id, text in texts.items() if notice in text.split("\n")}
    assert expected <= {
        row.doc_id for row in licenses_df.collect() if "CC-BY-NC-4.0" in row.licenses
    }
    assert expected and licenses_df.filter("license IS NOT NULL").count() < 0.05 * len(
        texts
    )


def test_removes_only_boilerplate_lines_shared_within_host(spark):
    folder = get_sample_data_dir("sf0.1")
    pages = queries.read_table(spark, folder, "pages").select(
        "page_id", "url", extract_visible_text("html")
    )
    pages = [
        (i, urlsplit(url).hostname, text.split("\n"))
        for i, url, text in pages.collect()
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, lines in pages
        for line in {line.strip(" ") for line in lines}
    )

    def should_keep_line(host: str, line: str) -> bool:
        return not line.strip() or pages_per_line[host, line.strip(" ")] <= max(
            2, pages_per_host[host] / 100
        )

    cleaned_df = queries.remove_page_boilerplate(spark, folder)
    assert set(row_counts(cleaned_df, "page_id", "text")) == {
        (i, "\n".join(line for line in lines if should_keep_line(host, line)))
        for i, host, lines in pages
    }
    [(largest_host, page_count)] = pages_per_host.most_common(1)
    remaining_footers = cleaned_df.filter(f"text LIKE '%© {largest_host}%'").count()
    assert remaining_footers < page_count / 4
