"""Token ids of whole texts with a byte-level BPE vocabulary, inside Spark tasks."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"    # beside it; lists the special tokens
SEPARATOR_ID = 0

# How the vocabulary was trained to split text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The rank file in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=2)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """One encoder per worker process and vocabulary."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(os.path.dirname(ranks_path), TOKENIZER_FILE), encoding="utf-8") as stored:
        added = {token["content"]: token["id"] for token in json.load(stored)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def document_ids(ranks_path: str, text: str | None) -> np.ndarray:
    """Ids of one document (null: empty text) followed by the separator id.

    The string of a special token in the text becomes that token.
    """
    ids = encoding(ranks_path).encode(text or "", allowed_special="all")
    ids.append(SEPARATOR_ID)
    return np.array(ids, dtype="<u4")
