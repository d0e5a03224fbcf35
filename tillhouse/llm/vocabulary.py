"""Load byte-level BPE token ranks from tiktoken or Hugging Face `tokenizers` files."""

from __future__ import annotations

import base64
import json
from pathlib import Path


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a mapping of token bytes to rank from a `.tiktoken` file or a `tokenizers` JSON file.

    A token's rank is its id. Special tokens are excluded, so their strings are treated as plain text.
    """
    content = Path(path).read_bytes()
    if Path(path).suffix == ".json":
        return _extract_tokenizer_ranks(json.loads(content))
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _extract_tokenizer_ranks(tokenizer: dict) -> dict[bytes, int]:
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    vocab = tokenizer["model"]["vocab"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    if tokenizer["normalizer"] or not is_plain_byte_level:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    merged_ids = [
        vocab["".join(merge).replace(" ", "")] for merge in tokenizer["model"]["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("the tokenizer's ids are not in the order of its merges")

    # The format stores printable bytes as is and maps the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 0x100)
    )
    special_ids = {token["id"] for token in tokenizer["added_tokens"]}
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocab.items()
        if rank not in special_ids
    }
