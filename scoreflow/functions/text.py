"""Tokenizers for word counting, as JVM-side column expressions.

Three rules are in use and they disagree on purpose ("Don't stop-me"):

* letters_only – split on white space, delete every non-letter, lower-case:  dont, stopme
* first_run    – split on U+0020 only, keep each piece's first run of letters, lower-case: don, stop
* word_chars   – every maximal run of letters, numbers, '_' or '"', case kept: Don, t, stop, me

Letters are Unicode category L and numbers category N, so '²' is a number and combining marks split
word_chars tokens. No Unicode normalisation is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import WHITESPACE, WHITESPACE_CLASS

_NOT_LETTER_OR_SPACE = rf"[^\p{{L}}{WHITESPACE}]"
_FIRST_RUN = r"(?:^| )[^ \p{L}]*(\p{L}+)"
WORD_CHARS = r'[\p{L}\p{N}_"]+'

TOKENIZERS = ("letters_only", "first_run", "word_chars")


def tokens_letters_only(line: Column) -> Column:
    """Deleting non-letters commutes with splitting on white space (white space is not a letter),
    so the line is cleaned once and split once; empty pieces are removed."""
    cleaned = F.lower(F.regexp_replace(line, _NOT_LETTER_OR_SPACE, ""))
    return F.array_remove(F.split(cleaned, f"{WHITESPACE_CLASS}+"), "")


def tokens_first_run(line: Column) -> Column:
    """First letter run of every space-separated piece, lower-cased after extraction."""
    runs = F.regexp_extract_all(line, F.lit(_FIRST_RUN), 1)
    # Runs hold no spaces and lower-casing adds none, so one lower() over the joined runs is exact.
    lowered = F.split(F.lower(F.array_join(runs, " ")), " ")
    return F.when(F.size(runs) == 0, runs).otherwise(lowered)


def tokens_word_chars(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(WORD_CHARS), 0)


def tokenize(line: Column, tokenizer: str) -> Column:
    return {
        "letters_only": tokens_letters_only,
        "first_run": tokens_first_run,
        "word_chars": tokens_word_chars,
    }[tokenizer](line)


def file_stem(name: Column) -> Column:
    """Text before the first '.', or the whole name without one; '.x' has the empty stem."""
    return F.substring_index(name, ".", 1)
