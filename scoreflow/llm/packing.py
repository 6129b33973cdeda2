"""Packing token sequences into padded training batches by optimal length buckets.

Every sequence is padded to the upper bound of its bucket. The bounds are chosen by dynamic programming over
the histogram of all lengths so that the padding is the least possible for that number of buckets. Within a
bucket, batches of equal shape are filled up to a token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.llm.tokens import ranks_path, token_ids
from scoreflow.llm.words import in_slices
from scoreflow.session import stage

#: Sequences that are numbered together in one task, about.
NUMBERED_TOGETHER = 200_000


def token_lengths(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """``(id, length)``: number of tokens of every whole text; 0 for a null or empty one."""
    path = ranks_path(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            lengths = [len(token_ids(t.as_py() or "", path)) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lengths, pa.int64())], ["id", "length"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, length long")


def optimal_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least padding in total.

    ``lengths`` ascend; the last one is always a bound. With sums as costs, the best split of the first j
    lengths into k buckets extends the best split of the first i into k - 1.
    """
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    n = len(lengths)
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    origins = []
    for _ in range(min(buckets, n)):
        # padded size of lengths i..j-1 in one bucket: (before[j] - before[i]) * lengths[j - 1]
        new, origin = cost.copy(), np.arange(n + 1)
        for j in range(1, n + 1):
            options = cost[:j] + (before[j] - before[:j]) * lengths[j - 1]
            i = int(options.argmin())
            if options[i] < new[j]:
                new[j], origin[j] = options[i], i
        origins.append(origin)
        cost = new
    bounds, j = [], n
    for origin in reversed(origins):
        if origin[j] != j:
            bounds.append(int(lengths[j - 1]))
            j = int(origin[j])
    return bounds[::-1]


def packed(lengths: DataFrame, buckets: int = 12, longest: int = 4096, budget: int = 32_768) -> DataFrame:
    """``(id, piece, first_token, length, padded_length, batch)``: the batch of every token sequence.

    ``lengths`` has ``(id, length)``. A text of more than ``longest`` tokens is cut into pieces of that many
    and a rest, so no token is lost; a text without tokens (or with a null length) has nothing to train on
    and is in no batch. Sequences of one batch have the same ``padded_length``, and at most ``budget`` tokens
    with padding (``budget`` is at least ``longest``). In each bucket only the last batch may have room left.
    Batches mix the texts of a bucket in hashed order. Repeated ids are separate sequences.
    """
    if budget < longest:
        raise ValueError("the token budget of a batch must hold the longest sequence")
    cuts = F.sequence(F.lit(0), ((F.col("length") - 1) / longest).cast("int"))
    pieces = stage(
        lengths.where("length > 0").select("id", "length", F.explode(cuts).alias("piece"))
        .withColumn("first_token", F.col("piece").cast("long") * longest)
        .withColumn("length", F.least(F.col("length") - F.col("first_token"), F.lit(longest)).cast("int")),
        "sequences",
    )
    histogram = pieces.groupBy("length").count().orderBy("length").collect()  # at most ``longest`` rows
    if not histogram:
        return pieces.select("id", "piece", "first_token", "length", F.lit(0).alias("padded_length"), F.lit("").alias("batch"))
    bounds = optimal_bounds(np.array([r["length"] for r in histogram]), np.array([r["count"] for r in histogram]), buckets)

    padded = F.coalesce(*(F.when(F.col("length") <= b, F.lit(b)) for b in bounds))
    shards = 1 + sum(r["count"] for r in histogram) // NUMBERED_TOGETHER
    mixed = F.xxhash64("id", "piece")
    rows = pieces.withColumn("padded_length", padded).withColumn("shard", F.pmod(mixed, F.lit(shards)))
    keys = ["padded_length", "shard"]
    earlier = Window.partitionBy("padded_length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(keys).count().select(*keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy(keys).orderBy(mixed, "id", "piece")) - 1
    number = F.floor((F.col("offset") + F.col("place")) / F.floor(F.lit(budget) / F.col("padded_length")))
    return rows.withColumn("place", place).join(offsets, keys).select(
        "id", "piece", "first_token", "length", "padded_length", F.concat_ws("-", "padded_length", number).alias("batch"))
