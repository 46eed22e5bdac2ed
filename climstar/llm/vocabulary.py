"""Byte-level vocabularies given as rank files."""

from __future__ import annotations

import base64
import os

#: How text is split before each part is encoded on its own.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes with their ids; read where the job is started."""
    with open(path or default_ranks_path(), "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)}
