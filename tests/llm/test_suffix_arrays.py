from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tillhouse.llm.kernels.arrays import slice_batches_by_key
from tillhouse.llm.kernels.suffix_arrays import (
    build_lcp_array,
    sort_by_doubling,
    sort_by_induction,
)

REPEAT_UNITS = st.lists(st.sampled_from(b"\0ab\xff"), max_size=12).map(bytes)
TEXTS = st.lists(
    st.builds(bytes.__mul__, REPEAT_UNITS, st.integers(1, 9)), max_size=5
).map(b"".join)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
@example(b"a" * 1500)
@example(b"abaababaabaab" * 120)
@example(bytes(bin(i).count("1") % 2 for i in range(3000)))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert sort_by_induction(symbols).tolist() == suffix_array
    assert sort_by_doubling(symbols).tolist() == suffix_array
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, [len(text), *suffix_array])
    ]
    assert (
        build_lcp_array(symbols, np.array(suffix_array, int)).tolist() == expected_lcp
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 6), min_size=1).map(sorted),
    st.integers(1, 5),
    st.integers(1, 9),
)
def test_rows_with_same_key_stay_in_one_shard(keys, batch_size, shard_size):
    batches = pa.table({"key": keys, "data": [b"xy"] * len(keys)}).to_batches(
        batch_size
    )
    shards = [
        shard["key"].to_pylist()
        for shard in slice_batches_by_key(batches, "key", shard_size)
    ]
    assert [key for shard in shards for key in shard] == keys
    assert all(left[-1] != right[0] for left, right in zip(shards, shards[1:]))
