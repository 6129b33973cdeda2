"""Exact search for the vectors with the highest inner products, by buckets of similar length.

Vectors are grouped by length, longest first, and cut into blocks. Every query first meets the longest vectors,
which gives it a score that its k best must reach. For any other block, that score and the greatest length in the
block give a local cosine threshold. Above 1 the block holds nothing for the query and is passed over. A low one
says little about directions, so the block's vectors are pruned by length alone; a high one confines the largest
coordinate of the query to a narrow range, and only vectors in that range are looked at. The products of what is
left are computed exactly, on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.session import stage

#: Ranges of lengths into which vectors are grouped.
BUCKETS = 32
#: About the most vectors of a block, and the most queries that meet a block in one task or one product.
BLOCK_VECTORS, BLOCK_QUERIES, AT_ONCE = 8192, 2048, 256
#: Longest vectors that every query meets first.
FIRST = 4096
#: From this local cosine threshold on, a block is pruned by a coordinate of the query, not by length.
COORDINATE_FROM = 0.8
#: A small share added to every bound, for what is lost in rounding.
SLACK = 1e-9
#: Greater lengths count as this one. Times any length of a whole vector but 0, it is beyond every 64-bit score.
LONGEST = 1e100


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``(id, size, length, vector)`` with components floor(scale * x), stored as 64-bit floats in bytes.

    Null vectors and those with null, non-finite or no components are left out; components count as non-finite
    if they are after scaling. Floats hold every other whole component exactly.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, lengths, packed = [], [], [], []
            for i, v in zip(batch["id"], batch["vector"]):
                with np.errstate(over="ignore"):
                    x = np.floor(np.array(v.values.to_numpy(zero_copy_only=False), float) * scale)
                if len(x) and np.isfinite(x).all():
                    ids.append(i.as_py())
                    sizes.append(len(x))
                    lengths.append(min(float(norms(x[None])[0]), LONGEST))
                    packed.append(x.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(lengths, pa.float64()), pa.array(packed, pa.binary())],
                ["id", "size", "length", "vector"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite).mapInArrow(run, "id long, size int, length double, vector binary")


def norms(vectors: np.ndarray) -> np.ndarray:
    """Lengths of vectors, infinite if their squares are."""
    with np.errstate(over="ignore"):
        return np.sqrt((vectors.astype(float) ** 2).sum(1))


def _any_size(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products on Python's own integers, which is slow."""
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(left) @ whole(right).T, -(2**63), 2**63 - 1).astype(np.int64)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers, as 64-bit integers; beyond those the nearest one."""
    a, b = norms(left), norms(right)
    if not (a.any() and b.any()):
        return np.zeros((len(left), len(right)), np.int64)
    bound = a.max() * b.max() * 1.001
    for kind, exact in ((np.float32, 2.0**24), (np.float64, 2.0**53)):  # sums of integers below these are exact
        if bound < exact:
            return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)
    if bound < 2.0**63:
        return left.astype(np.int64) @ right.astype(np.int64).T
    # A few long vectors do not slow down the others.
    out, a, b = np.zeros((len(left), len(right)), np.int64), a < 2.0**31, b < 2.0**31
    for rows, columns, multiply in ((a, b, products), (a, ~b, _any_size), (~a, b | ~b, _any_size)):
        if rows.any() and columns.any():
            out[np.ix_(rows, columns)] = multiply(left[rows], right[columns])
    return out


class Best:
    """The k highest scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.ids = np.zeros((queries, k), np.int64)
        self.scores = np.zeros((queries, k), np.int64)
        self.found = np.zeros(queries, np.int64)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        n = self.found[query]
        if len(ids) > self.k:  # what ties with the k-th highest stays for now
            least = np.partition(scores, len(scores) - self.k)[len(scores) - self.k]
            ids, scores = ids[scores >= least], scores[scores >= least]
        ids, scores = np.append(self.ids[query, :n], ids), np.append(self.scores[query, :n], scores)
        order = np.lexsort((ids, ~scores))[: self.k]
        self.found[query] = n = len(order)
        self.ids[query, :n], self.scores[query, :n] = ids[order], scores[order]

    def least(self, query: int) -> float:
        """What a further vector must reach, as far as is known."""
        return float(self.scores[query, -1]) if self.found[query] == self.k else -np.inf


class Block:
    """Vectors of similar length, longest first, with an order by each coordinate that is asked for."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.orders: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def by_coordinate(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        if at not in self.orders:
            values = self.vectors[:, at] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(values)
            self.orders[at] = order, values[order]
        return self.orders[at]

    def near(self, query: np.ndarray, length: float, cosine: float) -> np.ndarray:
        """Places of all vectors that can have this cosine or more with the query, told by one coordinate.

        With q and p in that coordinate of the two unit vectors, the cosine is at most
        q p + sqrt(1 - q^2) sqrt(1 - p^2): the angles of q and p differ by no more than the vectors do.
        """
        at = int(np.abs(query).argmax())
        order, values = self.by_coordinate(at)
        angle, reach = np.arccos(np.clip(query[at] / length, -1, 1)), np.arccos(min(1.0, cosine))
        low, high = np.cos(min(np.pi, angle + reach)), np.cos(max(0.0, angle - reach))
        return order[np.searchsorted(values, low - 1e-7) : np.searchsorted(values, high + 1e-7, "right")]

    def search(self, best: Best, ids: np.ndarray, queries: np.ndarray, lengths: np.ndarray, floors: np.ndarray) -> None:
        """Adds to ``best`` whatever of this block may be among the k best of a query."""
        longest = self.lengths[0]
        by_length, reach = [], 0
        for i, (query, length) in enumerate(zip(queries, lengths)):
            floor = max(best.least(i), floors[i])
            slack = SLACK * length * longest
            if floor > length * longest + slack:
                continue
            cosine = (floor - slack) / (length * longest) if length * longest > 0 else -1.0
            if cosine < COORDINATE_FROM:
                by_length.append(i)
                shortest = (floor - slack) / length if floor > 0 and length > 0 else -np.inf
                reach = max(reach, int(np.searchsorted(-self.lengths, -shortest, "right")))
                continue
            at = self.near(query, length, cosine)
            at = at[self.ids[at] != ids[i]]
            best.add(i, self.ids[at], products(query[None], self.vectors[at])[0])
        for some in (by_length[a : a + AT_ONCE] for a in range(0, len(by_length), AT_ONCE)):
            scores = products(queries[some], self.vectors[:reach])
            for i, row in zip(some, scores):
                own = (row >= max(best.least(i), floors[i])) & (self.ids[:reach] != ids[i])
                best.add(i, self.ids[:reach][own], row[own])


def _columns(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and lengths of rows whose vectors have the same size."""
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64)
    return table["id"].to_numpy(), vectors.reshape(table.num_rows, -1), table["length"].to_numpy()


def _with_floors(asked: DataFrame, longest: DataFrame, k: int) -> DataFrame:
    """``asked`` with the score that each query's k best are known to reach, from the longest vectors."""
    first = longest.toArrow()  # at most ``FIRST`` rows
    sizes = first["size"].to_numpy()
    blocks = {int(n): Block(*_columns(first.filter(pa.array(sizes == n)))) for n in np.unique(sizes)}
    shared = asked.sparkSession.sparkContext.broadcast(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, floors = batch["size"].to_numpy(), np.full(batch.num_rows, -np.inf)
            for n in np.unique(sizes):
                if block := shared.value.get(int(n)):
                    own = np.flatnonzero(sizes == n)
                    best = Best(len(own), k)
                    block.search(best, *_columns(batch.take(pa.array(own))), floors[own])
                    floors[own] = [best.least(i) for i in range(len(own))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floors)], [*batch.schema.names, "floor"])

    return asked.mapInArrow(run, "id long, size int, length double, vector binary, floor double")


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, id, score)``: for every query the ``k`` vectors with the highest inner products.

    Components count as floor(``scale`` * x), so products are whole numbers. ``queries`` has the columns of
    ``vectors``; a query's own id is no candidate, ties go to the smaller id, and a query with fewer candidates
    gets all. Vectors are compared with those that have as many components. Vectors that are null or have null or
    non-finite components take no part; nor do rows without an id. Rows that repeat an id
    are vectors of their own.
    """
    rows = stage(whole_vectors(vectors, scale, id_col, vector_col), "vectors")
    asked = whole_vectors(queries, scale, id_col, vector_col)
    asked = stage(_with_floors(asked, rows.orderBy(F.desc("length"), "id").limit(FIRST), k), "queries")

    edges = sorted(set(rows.approxQuantile("length", [i / BUCKETS for i in range(1, BUCKETS)], 0.1 / BUCKETS)))
    rows = rows.withColumn("bucket", F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e < F.col("length"))) if edges else F.lit(0))
    counts = rows.groupBy("size", "bucket").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))
    rows = rows.join(counts, ["size", "bucket"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")
    groups = asked.groupBy("size").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("groups"))
    asked = asked.join(groups, "size").withColumn("group", F.pmod(F.xxhash64("id"), "groups")).drop("groups")

    # Blocks meet only groups with a query that some vector as long as the block's longest could satisfy.
    needed = F.when((F.col("floor") > 0) & (F.col("length") > 0), F.col("floor") / F.col("length")).otherwise(float("-inf"))
    pairs = stage(
        rows.groupBy("size", "bucket", "part").agg(F.max("length").alias("longest"))
        .join(asked.groupBy("size", "group").agg(F.min(needed).alias("needed")), "size")
        .where(F.col("needed") <= F.col("longest") * (1 + 1e-6)).drop("longest", "needed"),
        "pairs",
    )
    keys = ["size", "bucket", "part", "group"]

    def search(block: pa.Table, group: pa.Table) -> pa.Table:
        best = Best(group.num_rows, k)
        if block.num_rows and group.num_rows:
            Block(*_columns(block)).search(best, *_columns(group), group["floor"].to_numpy())
        place = np.arange(k) < best.found[:, None]
        return pa.table({"query_id": np.repeat(group["id"].to_numpy(), best.found), "row": np.repeat(group["row"].to_numpy(), best.found), "id": best.ids[place], "score": best.scores[place]})

    asked = asked.withColumn("row", F.monotonically_increasing_id())
    found = rows.join(pairs, keys[:3]).groupBy(keys).cogroup(asked.join(pairs, ["size", "group"]).groupBy(keys)).applyInArrow(
        search, "query_id long, row long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
