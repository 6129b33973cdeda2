"""Toxicity classifier: a small convolutional network over hashed word embeddings.

Every word is the sum of two hashed embeddings, one of the whole word and one of its first bytes, so
inflected and compounded forms of a word share what was learned. Filters of one to three words slide over
the whole text, each keeps its highest response, and a linear layer turns those into a score. Every labelled
text is learned from: tasks train on a share of the texts each, and their networks are averaged after every
round. Training and scoring both run on the executors and read every text in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.labelled import labelled_texts
from scoreflow.llm.rows import rows_where
from scoreflow.llm.words import Words, batch_words, hashed_words, in_slices
from scoreflow.session import stage

WORD_BITS, HEAD_BITS = 18, 16
#: Bytes of a word that its second embedding sees.
HEAD_BYTES = 4
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: Row of both embeddings' table that is always zero: what lies beyond the end of a text.
BLANK = (1 << WORD_BITS) + (1 << HEAD_BITS)
#: Slots after each text, so that no filter reaches from one text into the next.
GAP = max(WIDTHS)

#: One network is trained on about so many texts, and on no more than so many bytes of their words.
SHARE_TEXTS, SHARE_BYTES = 10_000, 64 << 20
#: Clean and toxic texts in every batch; both kinds weigh the same.
BATCH = np.array([24, 8])
#: How often the networks of all shares are averaged.
ROUNDS = 2
#: Networks trained side by side: on either half of the texts, to set thresholds with the other, and on all.
HALVES, WHOLE = (0, 1), 2

#: Common words by which the language of a text is told, for its threshold.
COMMON_WORDS = {
    "en": "the of and to in is that it was for with as on are this by be at from or which",
    "fr": "le la les des du et une est que dans qui pour pas sur au avec sont ne ce il",
    "de": "der die das und ist von zu den mit ein eine nicht auf für im dem sich des als auch",
    "es": "el los las del y en que un una por con para es se no su al lo como más",
}
LANGUAGES = tuple(COMMON_WORDS)

#: With so many toxic texts to calibrate on, a threshold keeps half its distance from an even balance.
FEW = 10

#: The score that separates toxic texts from others, in every language.
CUT = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    embeddings: np.ndarray  # (BLANK + 1, SIZE)
    filters: np.ndarray  # (SIZE, sum(WIDTHS) * FILTERS): for each width and place in it, its filters
    biases: np.ndarray  # (len(WIDTHS) * FILTERS,)
    weights: np.ndarray  # the same shape
    bias: float
    thresholds: np.ndarray  # logit that separates the classes, by language; the last for any other text

    def logits(self, slots: Slots) -> np.ndarray:
        best = _responses(self.embeddings[slots.word] + self.embeddings[slots.head], self.filters, self.biases)
        edges = np.stack([slots.begin, slots.begin + np.maximum(slots.length, 1)], 1).ravel()
        pooled = np.maximum(np.maximum.reduceat(best, edges, 0)[::2], 0)
        return pooled @ self.weights + self.bias


@dataclass(frozen=True)
class Slots:
    """Embedding rows of the words of consecutive texts, with ``GAP`` blank slots after each text."""

    word: np.ndarray
    head: np.ndarray
    begin: np.ndarray
    length: np.ndarray


def _slots(words: Words) -> Slots:
    length = np.diff(words.first)
    begin = words.first[:-1] + GAP * np.arange(len(length))
    word = np.full(int(words.first[-1]) + GAP * len(length) + 1, BLANK, np.int32)
    head = word.copy()
    at = np.arange(len(words.hashes)) + GAP * np.repeat(np.arange(len(length)), length)
    word[at] = words.hashes >> np.uint64(64 - WORD_BITS)
    head[at] = (words.prefixes >> np.uint64(64 - HEAD_BITS)) + np.uint64(1 << WORD_BITS)
    return Slots(word, head, begin, length)


def _labelled_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """``(share, half, label, word, head)`` of every text, with the embedding rows of its words and the blanks after it."""
    for batch in in_slices(batches):
        marks = zip(*(batch[c].to_pylist() for c in ("share", "half", "label")))
        for _, _, words in batch_words(batch["text"], HEAD_BYTES):
            s = _slots(words)
            for begin, end in zip(s.begin, np.append(s.begin[1:], len(s.word) - 1)):
                yield *next(marks), s.word[begin:end], s.head[begin:end]


def _responses(x: np.ndarray, filters: np.ndarray, biases: np.ndarray) -> np.ndarray:
    """Response of every filter at every slot (its first word)."""
    each, out, k = x @ filters, np.empty((len(x), len(biases)), np.float32), 0
    for i, width in enumerate(WIDTHS):
        own = out[:, i * FILTERS : (i + 1) * FILTERS]
        own[:] = biases[i * FILTERS : (i + 1) * FILTERS]
        for place in range(width):
            own[: len(x) - place] += each[place:, k * FILTERS : (k + 1) * FILTERS]
            k += 1
    return out


def _language_table() -> np.ndarray:
    """Language of each word bucket that holds a common word of exactly one language; else none."""
    table = np.full(BLANK + 1, len(LANGUAGES), np.int8)
    for i, name in enumerate(LANGUAGES):
        others = {w for other in LANGUAGES if other != name for w in COMMON_WORDS[other].split()}
        own = hashed_words(pa.array([" ".join(w for w in COMMON_WORDS[name].split() if w not in others)]))
        table[own.hashes >> np.uint64(64 - WORD_BITS)] = i
    return table


def languages(slots: Slots, table: np.ndarray) -> np.ndarray:
    """Index into ``LANGUAGES`` of the language most of a text's common words belong to; else their number."""
    text = np.repeat(np.arange(len(slots.begin)), np.diff(np.append(slots.begin, len(slots.word))))
    counts = np.bincount(text * (len(LANGUAGES) + 1) + table[slots.word], minlength=len(slots.begin) * (len(LANGUAGES) + 1))
    counts = counts.reshape(len(slots.begin), -1)[:, :-1]
    return np.where(counts.any(1), counts.argmax(1), len(LANGUAGES))


def _parts(rows: np.ndarray) -> list[np.ndarray]:
    """Embeddings, filters, biases, weights and bias as views of one matrix with ``SIZE`` columns."""
    places, out = sum(WIDTHS) * FILTERS, len(WIDTHS) * FILTERS
    flat = rows[BLANK + 1 :].reshape(-1)
    at = np.cumsum([0, SIZE * places, out, out, 1])
    filters, *rest = (flat[i:j] for i, j in zip(at[:-1], at[1:]))
    return [rows[: BLANK + 1], filters.reshape(SIZE, places), *rest]


def _untrained(seed: int) -> np.ndarray:
    """The matrix of a network that has learned nothing yet."""
    rng = np.random.default_rng(seed)
    numbers = SIZE * sum(WIDTHS) * FILTERS + 2 * len(WIDTHS) * FILTERS + 1
    rows = np.zeros((BLANK + 1 - (-numbers // SIZE), SIZE), np.float32)
    table, filters, _, weights, _ = _parts(rows)
    table[:BLANK] = rng.normal(0, 0.1, (BLANK, SIZE))
    filters[:] = rng.normal(0, 0.5, filters.shape)
    weights[:] = np.tile(np.where(np.arange(FILTERS) % 4 == 3, -0.5, 0.5), len(WIDTHS))
    return rows


def _model(rows: np.ndarray, thresholds: np.ndarray) -> ToxicityModel:
    *parts, bias = _parts(rows)
    return ToxicityModel(*parts, float(bias[0]), thresholds)


def _train(
    start: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int, seed: int, pace: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Trains on from ``start``; returns the new matrix and which of its rows have learned.

    ``texts``: word and head rows of each text. Adagrad on the log loss. There are at least ``steps`` batches, and
    enough for every text to have its turn.
    """
    rng = np.random.default_rng(seed)
    rows = start.copy()
    params = _parts(rows)
    table, filters, biases, weights, bias = params
    squares = [np.full_like(p, 1e-3) for p in params]
    used = np.zeros(len(rows), bool)
    used[BLANK + 1 :] = True
    offset = np.concatenate([[0], np.cumsum(WIDTHS)])
    steps = max(steps, int(np.max(-(-np.bincount(labels, minlength=2) // BATCH))))

    def step(i: int, gradient: np.ndarray, rate: float, at=slice(None)) -> None:
        squares[i][at] += gradient**2
        params[i][at] -= rate * gradient / np.sqrt(squares[i][at])

    def turns(own: np.ndarray) -> Iterator[int]:
        while len(own):
            yield from rng.permutation(own)

    classes = [turns(np.flatnonzero(labels == y)) for y in (0, 1)]
    for done in range(steps):
        rate = pace * (0.1 * (1 - done / steps) + 0.01)
        g_filters, g_biases, g_weights, g_bias = (np.zeros_like(p) for p in params[1:])
        seen, changes = [], []
        for t in [t for own, n in zip(classes, BATCH) for t in islice(own, int(n))]:
            word, head = texts[t]
            x = table[word] + table[head]
            out = _responses(x, filters, biases)[: max(1, len(word) - GAP)]
            at = out.argmax(0)
            pooled = np.maximum(out[at, np.arange(len(at))], 0)
            p = 1 / (1 + np.exp(-np.clip(pooled @ weights + bias[0], -30, 30)))
            error = np.float32((p - labels[t]) * 0.5 / BATCH[labels[t]])
            g_weights += error * pooled
            g_bias += error
            back = error * weights * (pooled > 0)
            g_biases += back
            for i, width in enumerate(WIDTHS):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                for place in range(width):
                    k = slice((offset[i] + place) * FILTERS, (offset[i] + place + 1) * FILTERS)
                    where = at[own] + place
                    g_filters[:, k] += x[where].T * back[own]
                    change = (filters[:, k] * back[own]).T
                    seen += [word[where], head[where]]
                    changes += [change, change]
        seen_, inverse = np.unique(np.concatenate(seen), return_inverse=True)
        g_table = np.zeros((len(seen_), SIZE), np.float32)
        np.add.at(g_table, inverse, np.concatenate(changes))
        g_table[seen_ == BLANK] = 0
        used[seen_[np.abs(g_table).any(1)]] = True
        step(0, g_table, rate, seen_)
        for i, gradient in enumerate((g_filters + 1e-4 * filters, g_biases, g_weights + 1e-4 * weights, g_bias), 1):
            step(i, gradient, rate)
    return rows, used


def _best_cut(logits: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> float:
    """Middle of the gap between neighbouring logits that separates the labels best, drawn to 0 if few are 1.

    Best is the highest F0.5, for which a clean text lost counts more than a toxic one missed. ``weight`` is the
    number of texts with that logit and label.
    """
    order = np.argsort(-logits)
    hit = np.cumsum((labels * weight)[order])
    taken = np.cumsum(weight[order])
    toxic = hit[-1]
    f = 1.25 * hit / (taken + 0.25 * toxic)
    last = np.append(np.diff(logits[order]) != 0, True)  # equal logits fall on the same side
    k = int(np.argmax(np.where(last, f, -1)))
    below = logits[order][k + 1] if k + 1 < len(order) else logits[order][k] - 1
    return float((logits[order][k] + below) / 2 * toxic / (toxic + FEW))


def _averaged(texts: DataFrame, networks: list[np.ndarray], steps: int, seed: int, done: int) -> list[np.ndarray]:
    """One round: every share of ``texts`` trains all networks on; returns their means.

    A row of a network is averaged over the shares that changed it, so a word that few texts hold keeps its weight.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(networks)
    columns = [f"v{i}" for i in range(SIZE)]

    def trained(share: list[tuple]) -> Iterator[pa.RecordBatch]:
        for network in (*HALVES, WHOLE):
            own = [r for r in share if network in (r[1], WHOLE)]
            if not own:
                continue
            rows, used = _train(shared.value[network], [r[3:] for r in own], np.array([r[2] for r in own]), steps // (1 + done), seed + done, 1 / (1 + done))
            at = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), network, np.int32)), pa.array(at.astype(np.int32)), *(pa.array(rows[at, i]) for i in range(SIZE))],
                ["network", "row", *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, size = [], 0
        for row in _labelled_slots(batches):
            if share and (row[0] != share[0][0] or size > SHARE_BYTES):
                yield from trained(share)
                share, size = [], 0
            share.append(row)
            size += row[3].nbytes + row[4].nbytes
        if share:
            yield from trained(share)

    changed = texts.mapInArrow(run, "network int, row int, " + ", ".join(f"{c} float" for c in columns))
    means = changed.groupBy("network", "row").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()
    shared.unpersist()
    out = [n.copy() for n in networks]
    which, at = means["network"].to_numpy(), means["row"].to_numpy()
    values = np.stack([means[c].to_numpy() for c in columns], 1)
    for network, rows in enumerate(out):
        rows[at[which == network]] = values[which == network]
    return out


def _thresholds(texts: DataFrame, networks: list[np.ndarray], least: int) -> np.ndarray:
    """The threshold of every language, from all texts, each scored by the network of the half it is not in.

    Logits are counted in steps of 1/128, so that what is collected does not grow with the texts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(networks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, models = _language_table(), [_model(shared.value[k], np.zeros(0)) for k in HALVES]
        for batch in in_slices(batches):
            spoken, logits = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows)
            for i, (_, half, _, word, head) in enumerate(_labelled_slots(iter([batch]))):
                word, head = (np.append(x, np.int32(BLANK)) for x in (word, head))
                slots = Slots(word, head, np.array([0]), np.array([len(word) - 1 - GAP]))
                spoken[i], logits[i] = languages(slots, table)[0], models[1 - half].logits(slots)[0]
            steps = np.round(np.clip(logits, -30, 30) * 128).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(spoken), pa.array(steps), batch["label"]], ["language", "step", "label"])

    found = texts.mapInArrow(run, "language int, step int, label int").groupBy("language", "step", "label").count().toArrow()
    found = found.sort_by([("language", "ascending"), ("step", "ascending"), ("label", "ascending")])
    spoken, steps, y, count = (found[c].to_numpy() for c in ("language", "step", "label", "count"))
    every = np.unique(steps)
    texts_at = np.zeros((len(LANGUAGES) + 1, 2, len(every)))
    np.add.at(texts_at, (spoken, y, np.searchsorted(every, steps)), count)

    def cut(counts: np.ndarray) -> float:
        label, at = np.nonzero(counts)
        return _best_cut(every[at] / 128, label, counts[label, at])

    thresholds = np.full(len(LANGUAGES) + 1, cut(texts_at.sum(0)))
    for k in range(len(LANGUAGES)):
        if texts_at[k].sum(1).min() >= least:
            thresholds[k] = cut(texts_at[k])
    return thresholds


def fit(
    docs: DataFrame, labels: DataFrame, steps: int = 300, least: int = 25,
    id_col: str = "doc_id", text_col: str = "text", seed: int = 7,
) -> ToxicityModel:
    """Trains on every labelled text, read in full.

    ``labels`` has ``(id, label)`` with 1 for toxic. Each half of the texts is also scored by a network trained on
    the other half; from those scores comes the threshold of every language with at least ``least`` texts of both
    classes, and one threshold for all others. Without texts of both classes the model calls nothing toxic.
    """
    texts = labelled_texts(docs, labels, SHARE_TEXTS, id_col, text_col)
    texts = texts.withColumn("half", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2)).cast("int"))
    texts = stage(texts.sortWithinPartitions("share", F.xxhash64("id"), "id", "text").drop("id"), "labelled-texts")
    if texts.select("label").distinct().count() < 2:
        return _model(np.zeros_like(_untrained(seed)), np.full(len(LANGUAGES) + 1, 5.0))
    start = _untrained(seed)
    networks = [start] * (WHOLE + 1)
    for done in range(ROUNDS):
        networks = _averaged(texts, networks, steps, seed, done)
    for rows in networks:
        rows[: BLANK + 1][(rows == start)[: BLANK + 1].all(1)] = 0  # words never learned from say nothing
    return _model(networks[WHOLE], _thresholds(texts, networks, least))


def _judge(model: ToxicityModel) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Function from texts to their scores and languages."""
    table, cut = _language_table(), np.log(CUT / (1 - CUT))

    def judge(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores, spoken = [np.empty(0)], [np.empty(0, np.int64)]
        for _, _, words in batch_words(texts, HEAD_BYTES):
            slots = _slots(words)
            spoken.append(languages(slots, table))
            logits = model.logits(slots) - model.thresholds[spoken[-1]] + cut
            scores.append(1 / (1 + np.exp(-np.clip(logits, -30, 30))))
        return np.concatenate(scores), np.concatenate(spoken)

    return judge


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, language, score, toxic)`` of every document, from its whole text alone.

    The score runs from 0 to 1 and reaches ``CUT`` at the threshold of the text's language. A null or empty
    text gets the score of a text without words. Ids are passed on as they are, nulls and repeats included;
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the size of the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge, names = _judge(shared.value), pa.array([*LANGUAGES, None])
        for batch in in_slices(batches):
            p, spoken = judge(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["id"], names.take(pa.array(spoken)), pa.array(p), pa.array(p >= CUT)], ["id", "language", "score", "toxic"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, language string, score double, toxic boolean")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is not toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decide() -> Callable[[pa.Array], np.ndarray]:
        judge = _judge(shared.value)
        return lambda texts: judge(texts)[0] < CUT

    return rows_where(docs, text_col, decide)
