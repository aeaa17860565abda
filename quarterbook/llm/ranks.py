"""Byte-level BPE vocabularies stored as rank files: one base64 token and its rank per line."""

from __future__ import annotations

import base64
from functools import lru_cache

# How a text is split before merging; no merge crosses a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def encoding(path: str):
    """The vocabulary as an encoder, loaded once per Python worker."""
    import tiktoken
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
