"""Vectorised pre-tokenisation and byte-pair encoding for batches of texts."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import tiktoken

from tillhouse.llm.kernels.arrays import to_binary_array, byte_view

# `mark_pre_tokens` finds the same pre-tokens that this pattern matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pre-token boundary depends only on the bytes within this distance of it.
CONTEXT_BYTES = 16

ID_BYTES = 4

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_MAX_CACHED_PIECES = 100_000
_MAX_CACHED_PIECE_BYTES = 32


def character_classes() -> np.ndarray:
    """Build a lookup table from each 21-bit code point to its class in the split pattern.

    Uses tiktoken's own regex engine, because engines support different Unicode versions.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(1 << 21, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        encoder = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(encoder.encode_ordinary(all_chars)).decode()
        char_classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return char_classes


def mark_pre_tokens(texts: pa.Array, char_classes: np.ndarray) -> pa.Array:
    """Return a per-byte mask for each text: 1 where a pre-token starts, and 0 elsewhere."""
    data, offsets = byte_view(texts)
    num_bytes = len(data)
    data = np.r_[data, np.zeros(4, np.uint8)]
    byte_classes = _classify_bytes(data, char_classes)
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:] |= byte_classes[1:] != byte_classes[:-1]

    # Split the last character off each non-trailing whitespace run. If it is a plain space, it
    # becomes the prefix of the next pre-token.
    last_space = (
        (byte_classes[:-1] == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
    ).nonzero()[0]
    is_start[last_space + 1] = data[last_space] != ord(" ")
    for _ in range(2):
        last_space -= (data[last_space] >> 6 == 2) & ~is_text_boundary[last_space]
    is_start[last_space] = True

    apostrophes = (is_start & (data == ord("'"))).nonzero()[0]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + i] == byte) & ~is_text_boundary[matches + i]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return to_binary_array(is_start[:num_bytes].view(np.uint8), offsets)


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the class of each byte's UTF-8 character, or `_OTHER` for malformed sequences."""
    byte_classes = np.r_[char_classes[:0x80], np.full(0x80, _OTHER, np.uint8)][data]
    lead_positions = (data >= 0xC0).nonzero()[0]
    for width, prefix in ((2, 0b110), (3, 0b1110), (4, 0b11110)):
        starts = lead_positions[data[lead_positions] >> (7 - width) == prefix]
        for i in range(1, width):
            starts = starts[data[starts + i] >> 6 == 2]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for i in range(1, width):
            code_points = code_points << 6 | data[starts + i] & 0x3F
        byte_classes[starts[:, None] + np.arange(width)] = char_classes[code_points][
            :, None
        ]
    return byte_classes


def find_pre_token_boundaries(marks: pa.Array, start: int, length: int) -> pa.Array:
    """Return the pre-token start offsets in a byte range of each chunk, relative to `start`."""
    boundaries = [
        np.frombuffer(row, bool)[start : start + length].nonzero()[0]
        for row in marks.tolist()
    ]
    return pa.array([row.astype(np.int32) for row in boundaries], pa.list_(pa.int32()))


def encode_pieces(
    texts: pa.Array,
    marks: pa.Array,
    encoder: tiktoken.Encoding,
    piece_cache: dict[bytes, bytes],
) -> pa.Array:
    """Split texts at `marks` and return packed token ids, encoding each distinct piece once."""

    def encode_and_cache(piece: bytes) -> bytes:
        ids = encoder.encode_ordinary(piece.decode(errors="replace"))
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if (
            len(piece_cache) < _MAX_CACHED_PIECES
            and len(piece) <= _MAX_CACHED_PIECE_BYTES
        ):
            piece_cache[piece] = packed_ids
        return packed_ids

    data, offsets = byte_view(texts)
    starts = byte_view(marks)[0].view(bool).nonzero()[0]
    pieces = to_binary_array(data, np.r_[starts, len(data)]).dictionary_encode()
    distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
    encoded = pa.array(
        [
            piece_cache.get(piece) or encode_and_cache(piece)
            for piece in distinct_pieces
        ],
        pa.large_binary(),
    )
    ids, piece_offsets = byte_view(encoded.take(pieces.indices))
    return to_binary_array(ids, piece_offsets[np.searchsorted(starts, offsets)])


def decode_ids(packed_ids: pa.Array, vocab: pa.Array) -> pa.Array:
    """Decode each row's packed token ids into the concatenated token bytes."""
    ids, offsets = byte_view(packed_ids)
    tokens = vocab.take(ids.view("<u4"))
    if tokens.null_count:
        raise IndexError("a token id is not in the vocabulary")
    data, token_offsets = byte_view(tokens)
    return to_binary_array(data, token_offsets[offsets // ID_BYTES])
