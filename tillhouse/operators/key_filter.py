"""A Bloom filter that lets rows unaffected by a join or deduplication bypass the shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.operators.joins import is_broadcast_enabled
from tillhouse.sources.scratch import materialize

# A broadcast table of this many words takes about 80 MB. With 20 million keys, the false positive
# rate is about 5%.
_WORDS = 2_000_000


@dataclass(frozen=True, eq=False)
class KeyBloomFilter:
    """A Bloom filter stored as a table of 64-bit `words`, with bounded size for any number of keys.

    There are no false negatives; the false positive rate rises as keys are added. Rows with the
    same key get the same result. If broadcasts are disabled, no table is built and all keys pass.
    """

    words: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, key: Column | str) -> KeyBloomFilter:
        """Build a filter from the keys in `rows`."""
        return cls._holding(_digests(rows, key))

    @classmethod
    def of_repeated(cls, rows: DataFrame, key: Column | str) -> KeyBloomFilter:
        """Build a filter from the duplicate keys in `rows`."""
        return cls._holding(
            _digests(rows, key).groupBy("_digest").count().filter("count > 1")
        )

    @classmethod
    def of_shared(
        cls, rows: DataFrame, other_rows: DataFrame, key: Column | str
    ) -> KeyBloomFilter:
        """Build a filter from the keys present in both `rows` and `other_rows`."""
        other_digests = _digests(other_rows, key).distinct()
        return cls._holding(_digests(rows, key).join(other_digests, "_digest", "semi"))

    @classmethod
    def _holding(cls, digests: DataFrame) -> KeyBloomFilter:
        if not is_broadcast_enabled(digests.sparkSession):
            return cls(None)
        word_index, mask = _place(col("_digest"))
        return cls(
            digests.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )

    def stored(self, folder: str | None = None) -> KeyBloomFilter:
        """Materialize the filter for reuse across jobs."""
        return (
            self
            if self.words is None
            else KeyBloomFilter(materialize(self.words, folder))
        )

    def passing(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return rows whose key may be in the filter. `key` must match the filter's key type."""
        return rows if self.words is None else self._probe(rows, key, "semi")

    def others(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return the complement of `passing`: rows whose key is definitely not in the filter."""
        return rows.limit(0) if self.words is None else self._probe(rows, key, "anti")

    def _probe(self, rows: DataFrame, key: Column | str, how: str) -> DataFrame:
        word_index, mask = _place(_digest(key))
        join_conditions = [
            word_index == col("_word"),
            col("_bits").bitwiseAND(mask) == mask,
        ]
        return rows.join(broadcast(self.words), join_conditions, how)


def _digest(key: Column | str) -> Column:
    """Return the 40 hash bits that `_place` needs. Null is hashed like any other key."""
    return shiftrightunsigned(xxhash64(key), 24)


def _digests(rows: DataFrame, key: Column | str) -> DataFrame:
    return rows.select(_digest(key).alias("_digest"))


def _place(digest: Column) -> tuple[Column, Column]:
    """Return a digest's word index and the mask of its three bits within that word."""
    positions = [
        shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    masks = [call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions]
    return shiftright(shiftright(digest, 18) * _WORDS, 22), reduce(_bitwise_or, masks)


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)
