"""Quality classifier by compression: a text resembles the class whose dictionary packs it smaller.

One zstandard dictionary is built from well-rated and one from badly rated text. Each text is cut into
blocks, every block is compressed with either dictionary, and the difference of the two sizes per byte of
text says which class it resembles. A logistic curve turns that difference into a score.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.labelled import row_weights, sampled_texts
from scoreflow.llm.rows import rows_where
from scoreflow.llm.words import in_slices

#: Texts are compressed in blocks of so many bytes: within a longer one, what the text has said before
#: would matter more than the dictionary.
BLOCK = 1024
LEVEL = 3
#: A text counts as if it went on for so many bytes in the manner of typical good text: a few words tell
#: little against it.
BENEFIT_OF_DOUBT = 60


@dataclass(frozen=True)
class QualityModel:
    bad: bytes
    good: bytes
    typical: float  # median saving of good text
    slope: float
    offset: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_compressor(d) for d in (self.bad, self.good)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Compressor without the frame fields that are the same for either dictionary."""
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False)


def difference(text: bytes, compressors: list[zstandard.ZstdCompressor], typical: float) -> float:
    """Bytes that the good dictionary saves over the bad one, per byte of the whole text."""
    bad, good = (c.compress for c in compressors)
    saved = 0
    for k in range(0, len(text), BLOCK):
        block = text[k : k + BLOCK]
        saved += len(bad(block)) - len(good(block))
    return (saved + typical * BENEFIT_OF_DOUBT) / (len(text) + BENEFIT_OF_DOUBT)


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes; empty if there is too little text to build one."""
    blocks = [t[k : k + BLOCK] for t in texts for k in range(0, len(t), BLOCK)]
    blocks = sorted(set(blocks), key=zlib.crc32)  # repeated boilerplate counts once
    size = min(size, sum(map(len, blocks)) // 8)
    try:
        return zstandard.train_dictionary(size, blocks, level=LEVEL).as_bytes() if size >= 256 else b""
    except zstandard.ZstdError:
        return b""


def _calibrated(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the weighted logistic regression of ``y`` on ``x``, by Newton's method."""
    spread = x.std() or 1.0
    a = np.stack([x / spread, np.ones_like(x)], 1)
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        pull = a.T @ (weight * (y - p)) - 1e-2 * b
        bend = (a * (weight * p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, pull)
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return float(b[0] / spread), float(b[1])


def fit(
    docs: DataFrame, labels: DataFrame, per_class: int = 1500, dictionary_bytes: int = 64 << 10,
    id_col: str = "doc_id", text_col: str = "text",
) -> QualityModel:
    """Builds the dictionaries and the curve from at most ``per_class`` labelled texts of each class.

    ``labels`` has ``(id, label)`` with 1 for good text. The curve is fitted on texts whose own half of the
    sample did not go into the dictionaries that measure them; the dictionaries returned are built from both
    halves. Without texts of both classes every text gets the same score.
    """
    sample = sampled_texts(docs, labels, per_class, id_col, text_col).toArrow().sort_by("id")
    y = sample["label"].to_numpy().astype(np.int64)
    if len(np.unique(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return QualityModel(b"", b"", 0.0, 0.0, float(np.log(share / (1 - share))))
    texts = [t.encode() for t in sample["text"].to_pylist()]
    half = np.random.default_rng(5).permutation(len(y)) % 2
    x, size = np.zeros(len(y)), np.array([len(t) for t in texts]) + BENEFIT_OF_DOUBT
    for side in (0, 1):
        pair = [_compressor(_dictionary([texts[i] for i in np.flatnonzero((half != side) & (y == q))], dictionary_bytes)) for q in (0, 1)]
        for i in np.flatnonzero(half == side):
            x[i] = difference(texts[i], pair, 0.0)
    typical = float(np.median(x[y == 1]))
    x += typical * BENEFIT_OF_DOUBT / size
    weight = row_weights(labels, y)
    slope, offset = _calibrated(x, y, weight / weight.mean())
    return QualityModel(*(_dictionary([t for t, k in zip(texts, y) if k == q], dictionary_bytes) for q in (0, 1)), typical, slope, offset)


def _judge(model: QualityModel) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Function from texts to their scores and to the differences behind them."""
    pair = model.compressors()

    def judge(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = np.array([difference(t.as_py() or b"", pair, model.typical) for t in texts.cast(pa.binary())], float)
        return 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30))), x

    return judge


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, difference, score, good)`` of every document, from its whole text alone.

    The score is the likelihood of good quality, from 0 to 1; ``good`` is whether it is at least a half. A
    null or empty text counts as typical good text. Ids are passed on as they are, nulls and repeats included;
    other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _judge(model)
        for batch in in_slices(batches):
            p, x = judge(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(x), pa.array(p), pa.array(p >= 0.5)], ["id", "difference", "score", "good"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, difference double, score double, good boolean")


def without_bad(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is likelier of good than of bad quality."""
    def decide() -> Callable[[pa.Array], np.ndarray]:
        judge = _judge(model)
        return lambda texts: judge(texts)[0] >= 0.5

    return rows_where(docs, text_col, decide)
