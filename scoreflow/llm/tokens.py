"""The byte-level BPE tokenizer by which lengths are measured, loaded once in every Python worker."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How a text is split before merges: contractions, letters, digits, other characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: More white space in a row than this is encoded apart, as the pattern needs memory for each character of it.
LONG_RUN = 10_000
RANKS_FILE = "byte_bpe_50k.tiktoken"


def long_space(least: int) -> re.Pattern[str]:
    """At least so many characters that the pattern takes for white space."""
    return re.compile(rf"[^\S\x1c-\x1f]{{{least},}}")


LONG_SPACE = long_space(LONG_RUN)


def ranks_path(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, path: str) -> list[int]:
    """The tokens of a whole text, however long its runs of white space are."""
    known = tokenizer(path)
    if len(text) < LONG_RUN:
        return known.encode_ordinary(text)
    ids, begin = [], 0
    for run in LONG_SPACE.finditer(text):
        # The last character of a run belongs to what follows, if anything does.
        end = run.end() - (run.end() < len(text))
        ids += known.encode_ordinary(text[begin : run.start()])
        ids += known._encode_single_piece(text[run.start() : end])
        begin = end
    return ids + known.encode_ordinary(text[begin:])


@lru_cache(maxsize=2)
def token_bytes(path: str) -> np.ndarray:
    """Length in bytes of every token, by id."""
    known = tokenizer(path)
    return np.array([len(known.decode_single_token_bytes(i)) for i in range(known.n_vocab)], np.int64)
