"""Within-document repetition metrics for a batch of texts, from one word-level suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.kernels.arrays import split_words
from tillhouse.llm.kernels.suffix_arrays import build_lcp_array, sort_by_doubling

METRICS_SCHEMA = "n_words long, word_chars long, n_repeat_words long, n_covered_words long, longest_repeat long"


def measure_repeats(texts: pa.Array, window: int, min_repeat: int) -> list[np.ndarray]:
    """Compute the `METRICS_SCHEMA` columns for each text.

    Words covered by repeats are counted for two minimum lengths, `window` and `min_repeat`.
    """
    words, doc_indices = split_words(texts)
    # Symbols include the document index, so a common prefix never crosses a document boundary.
    symbols = doc_indices << 32 | words.dictionary_encode().indices.to_numpy()
    starts, lengths = _find_maximal_repeats(symbols)

    def sum_by_doc(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    def count_covered_words(min_length: int) -> np.ndarray:
        ends = np.zeros(len(symbols), np.int64)
        ends[starts] = (starts + lengths) * (lengths >= min_length)
        return sum_by_doc(
            doc_indices[np.maximum.accumulate(ends) > np.arange(len(symbols))]
        )

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices[starts], lengths)
    word_chars = sum_by_doc(doc_indices, pc.utf8_length(words).to_numpy())
    return [
        sum_by_doc(doc_indices),
        word_chars,
        count_covered_words(window),
        count_covered_words(min_repeat),
        longest_repeat,
    ]


def _find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeated spans not contained in a longer repeated span.

    The longest repeat at a position is the depth of the innermost LCP interval around its suffix,
    which is the larger of its LCP values with its two neighbours. It can't be extended to the
    right, and is maximal unless the repeat one position earlier contains it.
    """
    suffix_array = sort_by_doubling(symbols)
    lcp = np.r_[build_lcp_array(symbols, suffix_array), 0]
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    starts = (
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    ).nonzero()[0]
    return starts, repeat_lengths[starts]
