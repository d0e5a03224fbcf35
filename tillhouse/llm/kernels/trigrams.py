"""Executor-side kernels for training and scoring a sharded Kneser-Ney trigram model.

Frequent words are encoded as short codes, and all others as 64-bit hashes. N-grams are the columns
of an array with three rows u, v, w; bigrams and unigrams are left-padded with `NONE`. With a
discount D and a back-off weight g per context,

    p(w | u v) = g(u v) * (r(u v w) + p(w | v))
    r(u v w) = (count - D) / (total discount mass of the context u v)

and likewise for p(w | v). If each g is attributed to the word before the one that needs it, a
text's log probability is that of the same number of unseen words, plus one weight for each unigram,
bigram and trigram found in the model. N-grams are sharded by their last two positions, and looked
up within a shard by a 64-bit hash of all three.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.kernels.arrays import (
    byte_view,
    splitmix64,
    concat_ranges,
    run_starts,
    slice_batches,
    split_words,
)
from tillhouse.llm.kernels.packets import (
    pack_by_shard,
    iter_rows,
    dictionary_encode,
    pack,
    pack_arrays,
    unpack_packet,
    unpack_arrays,
)

# In a packet, `_HASHED` is a placeholder for the next entry in the packet's hash array.
NONE, START, END, _HASHED, FIRST_CODE = range(5)

_CODE_BITS = 20

# Log probabilities are summed as fixed-point integers in this unit, so sums don't depend on sharding.
LOG_UNIT = 2.0**-16

WORD_STATISTICS_COLUMNS = ("total", "followers", "n1", "n2", "n3", "n4", "predecessors")

# `lift` is the ratio of a word's unigram probability to that of an unseen word.
WORD_TABLE_COLUMNS = ("total", "back_off", "lift")

_BLOCK_BYTES = 4 << 20

# Number of keys hashed per chunk, chosen so that the working set fits in the CPU cache.
_CACHED_KEYS = 1 << 13

Batches = Iterator[pa.RecordBatch]
Records = tuple[np.ndarray, np.ndarray]


class _SortedHashIndex:
    """A lookup table keyed by distinct, sorted hashes and bucketed by their leading bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        prefix_bits = max(len(keys).bit_length(), 1)
        self._shift = 64 - prefix_bits
        bucket_sizes = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=1 << prefix_bits
        )
        self._starts = (bucket_sizes.cumsum() - bucket_sizes).astype(np.int32)
        self._keys = np.append(keys, ~np.uint64(0))
        self._values = np.append(values, np.int32(0))

    def __call__(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the value for each query key, or 0 if the key is missing."""
        positions = self._starts[(query_keys >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = (self._keys[positions] < query_keys).nonzero()[0]
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < query_keys[pending]]
        return self._values[positions] * (self._keys[positions] == query_keys)


def count_words(batches: Batches) -> Batches:
    """Yield the hash (`word`) and frequency (`uses`) of each distinct word per block of texts."""
    for block in slice_batches(batches, _BLOCK_BYTES):
        hashes, word_indices, _ = _hash_words(block["text"])
        yield pa.record_batch(
            {"word": hashes.view(np.int64), "uses": np.bincount(word_indices)}
        )


def code_book(hashes: np.ndarray, frequencies: np.ndarray) -> Records:
    """Return the sorted hashes and their codes, assigned in order of descending frequency."""
    order = np.argsort(hashes.view(np.uint64))
    ranks = np.argsort(np.argsort(-frequencies[order], kind="stable"))
    return hashes[order].view(np.uint64), (FIRST_CODE + ranks).astype(np.int32)


def count_trigrams(batches: Batches, codebook: Records, shards: int) -> Batches:
    """Count trigrams in each block of texts and route the partial counts to shards by context."""
    code_index = _SortedHashIndex(*codebook)
    for block in slice_batches(batches, _BLOCK_BYTES):
        grams = _extract_trigrams(*_encode_words(block["text"], code_index))[0]
        grams = grams.compress(grams[2] != START, 1)
        grams, counts = _sum_ngram_counts([(grams, np.ones(grams.shape[1], np.int64))])
        yield pack_by_shard(
            _assign_shards(grams[:2], shards), grams, counts, _pack_ngrams
        )


def sum_counts(batches: Batches) -> Batches:
    """Merge one shard's partial counts and report how many trigrams occur one to four times."""
    parts, n_buffered = [], 0
    for row in iter_rows(batches):
        parts.append(_unpack_ngrams(row["packet"], np.int64))
        n_buffered += len(parts[-1][1])
        if n_buffered > 2 * len(parts[0][1]) + 1_000_000:
            parts, n_buffered = [_sum_ngram_counts(parts)], 0
    if parts:
        grams, counts = _sum_ngram_counts(parts)
        counts_of_counts = {
            f"n{count}": [int((counts == count).sum())] for count in range(1, 5)
        }
        yield pa.record_batch(
            {"packet": [_pack_ngrams(grams, counts)], **counts_of_counts}
        )


def discount_counts(
    batches: Batches, discounts: np.ndarray, served: np.ndarray
) -> Batches:
    """Convert counts to r and log g, and route each entry to its lookup shard.

    `served` is a boolean mask of the shards that receive their entries in this pass.
    """
    for row in iter_rows(batches):
        grams, counts = _unpack_ngrams(row["packet"], np.int64)
        contexts, context_ids = _deduplicate_ngrams(grams[:2])
        applied_discounts = discounts[np.minimum(counts, 3)]
        mass = np.bincount(context_ids, applied_discounts)
        grams = np.hstack([grams, _pad_ngrams(contexts)])
        values = np.r_[
            (counts - applied_discounts) / mass[context_ids],
            np.log(mass / np.bincount(context_ids, counts)),
        ]
        yield pack_by_shard(
            *_route_to_shards(grams, values.astype(np.float32), served), _pack_ngrams
        )


def gather_shard(batches: Batches) -> Batches:
    """Merge one shard's entries into a single packet."""
    if rows := list(iter_rows(batches)):
        entries = map(
            np.hstack, zip(*[_unpack_ngrams(row["packet"], np.float32) for row in rows])
        )
        yield pa.record_batch(
            {"shard": np.int32([rows[0]["shard"]]), "packet": [_pack_ngrams(*entries)]}
        )


def word_statistics(batches: Batches, shards: int) -> Batches:
    """Compute a shard's partial `WORD_STATISTICS_COLUMNS` from its bigram continuation counts.

    Each row is routed to the word's home shard, which serves unigram lookups for that word.
    """
    for row in iter_rows(batches):
        grams = _unpack_ngrams(row["packet"], np.float32)[0]
        bigrams, inverse = _deduplicate_ngrams(grams[1:].compress(grams[0] != NONE, 1))
        counts = np.bincount(inverse)
        words, inverse = dictionary_encode(bigrams.ravel())
        first_ids, second_ids = np.split(inverse, 2)
        weights = [counts, None, *[counts == count for count in range(1, 5)]]
        sums = [
            np.bincount(first_ids, weight, len(words)).astype(np.int64)
            for weight in weights
        ]
        predecessors = np.bincount(second_ids, minlength=len(words))
        partial_stats = np.stack(
            [np.full(len(words), row["shard"]), *sums, predecessors], 1
        )
        yield pack_by_shard(
            _assign_shards(words[None], shards),
            words[None],
            partial_stats.astype(np.int32),
            _pack_rows,
        )


def sum_word_statistics(batches: Batches) -> Batches:
    """Sum `WORD_STATISTICS_COLUMNS` per `word` of a `home` shard, listing source shards in `users`."""
    if rows := list(iter_rows(batches)):
        (words,), source_shards, *partial_stats = _concat_packets(
            rows, [np.int32] * (1 + len(WORD_STATISTICS_COLUMNS))
        )
        order = np.argsort(words, kind="stable")
        group_starts = run_starts(words[order])
        source_shards = pa.ListArray.from_arrays(
            np.r_[group_starts, len(order)].astype(np.int32), source_shards[order]
        )
        home_shard = np.full(len(group_starts), rows[0]["shard"], np.int32)
        sums = [
            np.add.reduceat(column[order], group_starts, dtype=np.int64)
            for column in partial_stats
        ]
        yield pa.record_batch(
            [words[order[group_starts]], source_shards, home_shard, *sums],
            ["word", "users", "home", *WORD_STATISTICS_COLUMNS],
        )


def deal_words(batches: Batches) -> Batches:
    """Replicate the `WORD_TABLE_COLUMNS` values of each `word` to all of its `shards`."""
    for batch in batches:
        row_indices = pc.list_parent_indices(batch["shards"]).to_numpy()
        table = np.stack(
            [batch[name].to_numpy().astype(float) for name in WORD_TABLE_COLUMNS], 1
        )
        shard_ids = batch["shards"].flatten().to_numpy().astype(np.int64)
        yield pack_by_shard(
            shard_ids,
            batch["word"].to_numpy()[None, row_indices],
            table[row_indices],
            _pack_rows,
        )


def gather_words(batches: Batches) -> Batches:
    """Merge one shard's word table rows into a single packet."""
    if rows := list(iter_rows(batches)):
        packet = _pack_table(
            *_concat_packets(rows, [np.float64] * len(WORD_TABLE_COLUMNS))
        )
        yield pa.record_batch(
            {"shard": np.int32([rows[0]["shard"]]), "words": [packet]}
        )


def encode(
    batches: Batches, codebook: Records, code_weights: np.ndarray, shards: int
) -> Batches:
    """Encode each text block as one row of `documents`, `words` and per-shard request counts (`loads`).

    Unigram weights of codebook words are read locally from `code_weights` and summed into each
    document's `coded_weight`.
    """
    code_index = _SortedHashIndex(*codebook)
    for block in slice_batches(batches, _BLOCK_BYTES):
        words, word_counts = _encode_words(block["text"], code_index)
        grams, doc_indices = _build_lookup_requests(words, word_counts)
        weight_sums = (
            np.bincount(doc_indices, code_weights[_to_short_codes(grams[2])]) * LOG_UNIT
        )
        documents = block.drop_columns("text").append_column(
            "n_words", pa.array(word_counts)
        )
        documents = documents.append_column("coded_weight", pa.array(weight_sums))
        yield pa.record_batch(
            {
                "documents": pa.ListArray.from_arrays(
                    [0, len(block)], documents.to_struct_array()
                ),
                "words": [_pack_words(words[None], word_counts)],
                "loads": [np.bincount(_assign_shards(grams[1:], shards))],
            }
        )


def ask(batches: Batches, served: np.ndarray) -> Batches:
    """Route lookup requests for each block's trigrams and hashed words to the `served` shards."""
    for row in iter_rows(batches):
        (words,), word_counts = _unpack_words(row["words"], 1, np.int64)
        requests = pack_by_shard(
            *_route_to_shards(*_build_lookup_requests(words, word_counts), served),
            _pack_lookup_requests,
        )
        yield requests.append_column(
            "block", pa.array(np.full(len(requests), row["block"]))
        )


def answer(batches: Batches, discounts: np.ndarray, unseen: float) -> Batches:
    """Join a stream of lookup requests to one shard and yield partial scores per document.

    The shard's own rows must precede the requests.
    """
    shard, weight_index = {}, None
    for row in iter_rows(batches):
        if row["block"] is None:
            shard |= {name: row[name] for name in ("packet", "words") if row[name]}
            continue
        weight_index = weight_index or _SortedHashIndex(
            *_compute_ngram_weights(
                shard.get("packet"), shard.get("words"), discounts, unseen
            )
        )
        grams, doc_deltas = _unpack_words(row["packet"], 3, np.int32)
        scores = weight_index(_hash_ngrams(grams))
        doc_indices = doc_deltas.cumsum()
        is_trigram = grams[0] != NONE
        scores[is_trigram] += weight_index(
            _hash_ngrams(grams[1:].compress(is_trigram, 1))
        )
        unique_docs = np.bincount(doc_indices).nonzero()[0]
        sums = np.bincount(doc_indices, scores)[unique_docs].astype(np.int64)
        yield pa.record_batch(
            {"block": [row["block"]], "packet": [pack(unique_docs, sums)]}
        )


def sum_answers(answers: pa.Table) -> pa.Table:
    """Sum one block's partial scores into a weight per document, in document order."""
    parts = [
        unpack_packet(packet, np.int64) for packet in answers["packet"].to_pylist()
    ]
    sums = np.bincount(*map(np.concatenate, zip(*parts)))
    return pa.table({"block": answers["block"][:1], "weight": [sums * LOG_UNIT]})


def _compute_ngram_weights(
    entries: bytes | None,
    word_table: bytes | None,
    discounts: np.ndarray,
    unseen: float,
) -> Records:
    """Return a shard's sorted n-gram keys and their log probability contributions, in `LOG_UNIT`."""
    entries = entries or _pack_ngrams(
        np.zeros((3, 0), np.int64), np.zeros(0, np.float32)
    )
    word_table = word_table or _pack_table(
        np.zeros((1, 0), np.int64), *np.zeros((3, 0))
    )
    words, total, back_off, lift = _unpack_table(word_table)
    grams, values = _unpack_ngrams(entries, np.float32)
    is_trigram = grams[0] != NONE
    is_hashed = _is_hashed(words)
    parts = [
        _to_weight_records(words[None, is_hashed], np.log(back_off * lift)[is_hashed]),
        _to_weight_records(grams.compress(~is_trigram, 1), values[~is_trigram]),
    ]
    grams = grams.compress(is_trigram, 1)
    values = values[is_trigram]
    bigrams, bigram_ids = _deduplicate_ngrams(grams[1:])
    continuation_counts = np.bincount(bigram_ids)
    context_ids, word_ids = np.split(
        pc.index_in(pa.array(bigrams.ravel()), pa.array(words)).to_numpy(), 2
    )
    back_off_probs = back_off[context_ids] * lift[word_ids] * unseen
    bigram_probs = (
        continuation_counts - discounts[np.minimum(continuation_counts, 3)]
    ) / total[context_ids] + back_off_probs
    parts.append(_to_weight_records(bigrams, np.log(bigram_probs / back_off_probs)))
    parts.append(_to_weight_records(grams, np.log1p(values / bigram_probs[bigram_ids])))
    del grams, bigrams, bigram_ids, continuation_counts, back_off_probs, bigram_probs
    keys, weights = map(np.concatenate, zip(*parts))
    order = _argsort_keys(keys)
    keys = keys[order]
    group_starts = run_starts(keys)
    return keys[group_starts], np.add.reduceat(
        weights[order], group_starts, dtype=np.int32
    )


def quantise_logs(log_values: np.ndarray) -> np.ndarray:
    return np.rint(log_values / LOG_UNIT).astype(np.int32)


def _to_weight_records(grams: np.ndarray, log_weights: np.ndarray) -> Records:
    return _hash_ngrams(grams), quantise_logs(log_weights)


def _encode_words(texts: pa.Array, code_index: _SortedHashIndex) -> Records:
    """Return the encoded words of all texts in order, and the word count of each text."""
    hashes, word_indices, word_counts = _hash_words(texts)
    codes = code_index(hashes)
    return np.where(codes, codes, hashes.view(np.int64))[word_indices], word_counts


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words' hashes, each word's index into them, and word counts per text."""
    words, doc_indices = split_words(pc.utf8_lower(texts))
    words = words.dictionary_encode()
    data, offsets = byte_view(words.dictionary)
    # Tabulation hashing: sum a hash of each byte and its position in the word.
    hashes = np.add.reduceat(
        splitmix64(concat_ranges(1, np.diff(offsets)) << 8 | data), offsets[:-1]
    )
    return (
        splitmix64(hashes),
        words.indices.to_numpy(),
        np.bincount(doc_indices, minlength=len(texts)),
    )


def _extract_trigrams(words: np.ndarray, word_counts: np.ndarray) -> Records:
    """Return the trigrams ending at each start token, word and end token, with document indices."""
    doc_indices = np.arange(len(word_counts), dtype=np.int32)
    padded = np.full(len(words) + 4 * len(doc_indices), START)
    padded[np.arange(len(words)) + 4 * np.repeat(doc_indices, word_counts) + 3] = words
    padded[np.cumsum(word_counts + 4) - 1] = END
    within_doc = (padded[:-2] != END) & (padded[1:-1] != END)
    grams = np.stack(
        [padded[:-2][within_doc], padded[1:-1][within_doc], padded[2:][within_doc]]
    )
    return grams, np.repeat(doc_indices, word_counts + 2)


def _build_lookup_requests(words: np.ndarray, word_counts: np.ndarray) -> Records:
    grams, doc_indices = _extract_trigrams(words, word_counts)
    hashed_indices = _is_hashed(grams[2]).nonzero()[0]
    return (
        np.hstack([grams, _pad_ngrams(grams[2:, hashed_indices])]),
        np.r_[doc_indices, doc_indices[hashed_indices]],
    )


def _route_to_shards(
    grams: np.ndarray, values: np.ndarray, served: np.ndarray
) -> list[np.ndarray]:
    """Return the shard IDs, n-grams and values of the records whose shard is set in `served`."""
    shard_ids = _assign_shards(grams[1:], len(served))
    selected = served[shard_ids].nonzero()[0]
    return [shard_ids[selected], grams.take(selected, 1), values[selected]]


def _pad_ngrams(grams: np.ndarray) -> np.ndarray:
    return np.vstack([np.full((3 - len(grams), grams.shape[1]), NONE), grams])


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Hash each n-gram. `splitmix64` maps 0 to 0, so padding does not affect the hash."""
    keys = np.zeros(grams.shape[1], np.uint64)
    for offset in range(0, len(keys), _CACHED_KEYS):
        chunk = keys[offset : offset + _CACHED_KEYS]
        for row in grams:
            chunk[:] = splitmix64(
                chunk + row[offset : offset + _CACHED_KEYS].view(np.uint64)
            )
    return keys


def _assign_shards(shard_keys: np.ndarray, shards: int) -> np.ndarray:
    return ((_hash_ngrams(shard_keys) >> 32) * np.uint64(shards) >> 32).astype(np.int64)


def _is_hashed(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint64) >= 1 << _CODE_BITS


def _to_short_codes(words: np.ndarray) -> np.ndarray:
    codes = words.astype(np.int32)
    codes[_is_hashed(words)] = _HASHED
    return codes


def _from_short_codes(codes: Sequence[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    words = np.stack(codes, dtype=np.int64)
    words[words == _HASHED] = hashes
    return words


def _pack_words(words: np.ndarray, *columns: np.ndarray) -> bytes:
    """Serialise rows of words and any flat arrays. Hashes don't compress, so are stored separately."""
    codes = _to_short_codes(words)
    return pack_arrays(words[codes == _HASHED], *codes, *columns)


def _unpack_words(packet: bytes, rows: int, *dtypes: type) -> list[np.ndarray]:
    hashes, *arrays = unpack_arrays(packet, np.int64, *[np.int32] * rows, *dtypes)
    return [_from_short_codes(arrays[:rows], hashes), *arrays[rows:]]


def _pack_rows(words: np.ndarray, rows: np.ndarray) -> bytes:
    return _pack_words(words, *rows.T.copy())


def _concat_packets(rows: list[dict], dtypes: list[type]) -> Iterator[np.ndarray]:
    """Unpack several packets and concatenate their unigrams and value columns."""
    return map(
        np.hstack, zip(*[_unpack_words(row["packet"], 1, *dtypes) for row in rows])
    )


def _pack_lookup_requests(grams: np.ndarray, owner: np.ndarray) -> bytes:
    return _pack_words(grams, np.diff(owner, prepend=0).astype(np.int32))


def _pack_table(words: np.ndarray, *columns: np.ndarray) -> bytes:
    order = np.argsort(words[0])
    parts = [part for column in columns for part in dictionary_encode(column[order])]
    return _pack_words(words.take(order, 1), *parts)


def _unpack_table(packet: bytes) -> list[np.ndarray]:
    (words,), *parts = _unpack_words(
        packet, 1, *[np.float64, np.int32] * len(WORD_TABLE_COLUMNS)
    )
    return [words, *map(np.take, parts[::2], parts[1::2])]


def _pack_ngrams(grams: np.ndarray, values: np.ndarray) -> bytes:
    """Serialise n-grams sorted by (v, w), delta-encoding v, and w within each run of equal v."""
    v, w = _to_short_codes(grams[1:]).astype(np.uint64)
    order = _argsort_keys((v << _CODE_BITS | w) << 64 - 2 * _CODE_BITS)
    grams = grams.take(order, 1)
    codes = _to_short_codes(grams)
    v_deltas, w_deltas = np.diff(codes[1:], prepend=np.int32(0))
    deltas = [v_deltas, np.where(v_deltas, codes[2], w_deltas)]
    return pack_arrays(
        grams[codes == _HASHED], codes[0], *deltas, *dictionary_encode(values[order])
    )


def _unpack_ngrams(packet: bytes, value_dtype: type) -> Records:
    dtypes = (np.int64, np.int32, np.int32, np.int32, value_dtype, np.int32)
    hashes, u, v_deltas, w_deltas, values, value_indices = unpack_arrays(
        packet, *dtypes
    )
    w = w_deltas.cumsum()
    w -= np.maximum.accumulate(np.where(v_deltas, w - w_deltas, 0))
    return _from_short_codes([u, v_deltas.cumsum(), w], hashes), values[value_indices]


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort unsigned 64-bit keys.

    `sort` is far faster than `argsort`, so indices are packed into the keys' low bits. A stable sort
    then corrects the few positions where the overwritten bits affect the order.
    """
    index_bits = len(keys).bit_length()
    packed = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    order = packed.view(np.int64) & (1 << index_bits) - 1
    return order[np.argsort(keys[order], kind="stable")]


def _deduplicate_ngrams(grams: np.ndarray) -> Records:
    """Return the distinct n-grams and each input n-gram's index into them."""
    keys = _hash_ngrams(grams)
    order = _argsort_keys(keys)
    group_starts = run_starts(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(keys))
    )
    return grams.take(order[group_starts], 1), inverse


def _sum_ngram_counts(parts: list[Records]) -> Records:
    grams, counts = map(np.hstack, zip(*parts))
    grams, inverse = _deduplicate_ngrams(grams)
    return grams, np.bincount(inverse, counts).astype(np.int64)
