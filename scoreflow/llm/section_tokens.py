"""Token counts of the sections of a text, from encoding the whole text once.

Sections cannot be encoded one by one, as tokens may cross their boundaries. So the whole text is encoded, the
span of characters behind each token is worked out, and spans are joined to the sections' intervals; an explicit
rule says where a token counts that lies in more than one section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.tokens import ranks_path, token_bytes, token_ids
from scoreflow.llm.words import in_slices

#: Where a token counts: in the section of its first character, in that of its last one, or in each section by
#: the share of its characters there.
RULES = ("first", "last", "share")


def token_spans(text: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token, and the one after its last; tokens that split a character both have it."""
    ends = np.cumsum(token_bytes(path)[token_ids(text, path)])
    begins = np.append(0, ends[:-1]) if len(ends) else ends
    if len(text) == (ends[-1] if len(ends) else 0):  # one byte a character
        return begins, ends
    place = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)  # characters begun so far
    return place[begins] - 1, place[ends - 1]


def counted(first: np.ndarray, last: np.ndarray, begins: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each interval of characters. Intervals may overlap or leave gaps; each is counted by itself."""
    if rule == "share":
        if not len(last):
            return np.zeros(len(begins))
        # Each character carries its part of every token it belongs to; sums of those up to each character.
        change = np.bincount(first, 1 / (last - first), last.max() + 1) - np.bincount(last, 1 / (last - first), last.max() + 1)
        before = np.append(0, np.cumsum(np.cumsum(change)[:-1]))
        return before[ends] - before[begins]
    place = first if rule == "first" else last - 1
    return (np.searchsorted(place, ends) - np.searchsorted(place, begins)).astype(float)


def line_sections(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every line, its line break included; an empty text has none."""
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(characters == 10) + 1
    if len(characters) and (not len(ends) or ends[-1] < len(characters)):
        ends = np.append(ends, len(characters))
    return np.append(0, ends[:-1]) if len(ends) else ends, ends


def section_tokens(
    docs: DataFrame, sections_col: str | None = None, rule: str = "first", id_col: str = "doc_id", text_col: str = "text",
    folder: str | None = None,
) -> DataFrame:
    """``(id, section, begin, end, tokens)``: tokens of every section of every whole text.

    ``sections_col`` names an array of ``(begin, end)`` in characters, such as the fields a text was put together
    from; without it every line is a section. Sections are numbered from 0 in their order; those that reach beyond
    the text are cut there. With a rule other than "share", sections that tile a text add up to its tokens. A null
    or empty text has no lines, and its given sections have no tokens. Null sections are left out.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    path = ranks_path(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            given = batch["sections"].to_pylist() if sections_col else None
            rows, found = [], []
            for k, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                if given is None:
                    begins, ends = line_sections(text)
                    numbers = np.arange(len(begins))
                else:
                    own = [(n, *s.values()) for n, s in enumerate(given[k] or []) if s and None not in s.values()]
                    numbers, begins, ends = np.array(own, np.int64).reshape(-1, 3).T
                    begins, ends = np.clip(begins, 0, len(text)), np.clip(ends, 0, len(text))
                    ends = np.maximum(begins, ends)
                if len(numbers):
                    rows.append(np.full(len(numbers), k))
                    found.append(np.stack([numbers, begins, ends, counted(*token_spans(text, path), begins, ends, rule)]))
            if found:
                columns = np.concatenate(found, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(np.concatenate(rows))), *(pa.array(c.astype(np.int32)) for c in columns[:3]), pa.array(columns[3])],
                    ["id", "section", "begin", "end", "tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *([F.col(sections_col).alias("sections")] if sections_col else []))
    return texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, section int, begin int, end int, tokens double")
