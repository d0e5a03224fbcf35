"""Mergeable sketches for approximate distinct counts without shuffling every distinct value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# A HyperLogLog sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)
