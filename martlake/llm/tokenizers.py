"""Byte-pair encodings read from public rank files."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content, read where the job starts and sent along with its tasks (under 1 MB).

    ``path`` defaults to the 50k-token file in the folder named by TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as ranks:
        return ranks.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file, built once per Python worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
