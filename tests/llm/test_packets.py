from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.kernels.packets import pack_by_shard, pack, unpack_packet


@pytest.mark.parametrize("value_type", [np.int32, np.int64, np.float32])
@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-(2**31), 2**31 - 1))
    )
)
def test_pack_unpack_round_trip(value_type, records):
    keys, values = np.array(records, np.int64).reshape(-1, 2).T.copy()
    values = values.astype(value_type)
    for actual, expected in zip(
        unpack_packet(pack(keys, values), value_type), (keys, values)
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_pack_by_shard_preserves_record_order():
    packets = pack_by_shard(
        np.array([5, 2, 5]), np.array([9, 8, 7]), np.arange(3)
    ).to_pylist()
    keys_by_shard = {
        row["shard"]: unpack_packet(row["packet"], np.int64)[0].tolist()
        for row in packets
    }
    assert keys_by_shard == {2: [8], 5: [9, 7]}
