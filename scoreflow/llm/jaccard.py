"""Exact Jaccard join of documents on their word n-grams.

Two documents link when their sets of n-grams are similar enough. The join finds every link without comparing
all pairs:

1. Documents with equal sets are taken together; from here on, each distinct set is one row.
2. A set with too many n-grams that no other set has cannot link with any; most sets go here.
3. The others are indexed. Their n-grams are ordered from rare to frequent and a prefix is taken that any
   linked partner must share. Rare n-grams are indexed one by one. A set whose prefix reaches its frequent
   n-grams deals them into classes and indexes each class as one combination, in so many classes that two
   linked sets agree in at least one.
4. Sets that meet in the index form clusters. Within a cluster, blocks of bounded size are compared exactly.

Only sets that nothing ties together yet are compared with each other. In a large cluster every block also holds the same
few sets, which tie most of near copies together at once; what is left then is compared with the whole cluster. So the
work grows with a group of near copies, not with its square, unless all links are to be counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.components import connected_components
from scoreflow.llm.rows import broadcast_if_small
from scoreflow.llm.words import batch_words, in_slices, mix
from scoreflow.session import stage

#: N-grams in more sets than this are indexed in combinations.
RARE = 8
#: Step 2 looks at the n-grams with the lowest hashes, this share of all. With more of them it takes longer and leaves
#: fewer sets for the steps after it.
SEEN = 0.35
#: Most sets, and about the most n-grams, of a block that is compared with another.
BLOCK_SETS, BLOCK_GRAMS = 512, 1 << 19
#: The sets that all blocks of a large cluster have in common are about this part of a block.
COMMON = 8


def gram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct ``width``-word n-grams of every text.

    A text with fewer words has one n-gram, the whole of it; one without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, _, words in batch_words(texts):
        h, first = words.hashes, words.first
        grams = np.zeros(max(0, len(h) - width + 1), np.uint64)
        for place in range(width):
            grams += h[place : place + len(grams)] * factors[place]
        grams = mix(grams)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(grams[a : b - width + 1])
            elif b > a:
                yield mix((h[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield h[a:a]


def set_hash(grams: np.ndarray) -> int:
    """Hash of a set, by which equal sets are found."""
    total = mix(grams * np.uint64(0x9E3779B97F4A7C15)).sum(keepdims=True, dtype=np.uint64)
    return int(mix(total + np.uint64(len(grams))).view(np.int64)[0])


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per array."""
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([*arrays, np.empty(0, np.int64)]) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def arrays_of(column: pa.Array) -> list[np.ndarray]:
    """The lists of 64-bit integers of an Arrow column without nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]


class Threshold:
    """What a Jaccard similarity of at least ``percent`` / 100 implies for the sizes of linked sets."""

    def __init__(self, percent: int, largest: int):
        self.percent = percent
        edges = [1]
        while edges[-1] <= largest:
            edges.append(edges[-1] * 100 // percent + 1)
        #: Size bands: linked sets are in the same band or in neighbouring ones.
        self.edges = np.array(edges)

    def band(self, size):
        return np.searchsorted(self.edges, size, "right") - 1

    def missing(self, size: int) -> int:
        """Most n-grams of a set of this size that a linked set may lack."""
        return size - -(-size * self.percent // 100)

    def differing(self, band: int) -> int:
        """Most n-grams in one but not both of two linked sets, the smaller one being of this band."""
        return int(self.edges[band + 1] - 1) * (100 - self.percent) // self.percent


def signatures(size: int, rare: np.ndarray, frequent: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Index keys of a set of ``size`` n-grams, of which ``rare`` (rarest first) and ``frequent`` occur elsewhere.

    The n-grams that occur nowhere else come first in the order of the prefix. If two linked sets have a rare
    n-gram in common, the first such is in both prefixes. If not, their prefixes reach the frequent ones and at
    most ``differing`` of the classes differ. So they agree in a class with n-grams, or only in empty classes;
    then each has n-grams in at most ``differing`` classes, and those sets are indexed by single n-grams.
    """
    left = threshold.missing(size) + 1 - (size - len(rare) - len(frequent))
    keys = [rare[: max(0, left)]]
    if left > len(rare) and len(frequent):
        own = int(threshold.band(size))
        for band in (own - 1, own) if own else (own,):
            if differing := threshold.differing(band):
                classes = differing + differing // 4 + 2
                seed = mix(np.array([band + 1], np.uint64))
                of = (mix(frequent ^ seed) % np.uint64(classes)).astype(np.int64)
                order = np.argsort(of, kind="stable")
                starts = np.flatnonzero(np.diff(of[order], prepend=-1))
                keys.append(mix(np.add.reduceat(mix(frequent[order] + seed), starts) + of[order][starts].astype(np.uint64)))
                if len(starts) <= differing:
                    keys.append(mix(frequent - seed))
    return np.concatenate(keys)


def _compare(percent: int, count_links: bool):
    """Function over the sets of two blocks (``side`` 0 and 1) or of one block alone, each with the group (``low``) it
    is known to be in. Returns which groups are one, and how many documents each set links with if that is asked for."""
    def run(table: pa.Table) -> pa.Table:
        side, ids, copies, before = (table[c].to_numpy() for c in ("side", "set", "copies", "low"))
        grams, alone = arrays_of(table["grams"]), table["alone"][0].as_py()
        a = np.flatnonzero(side == 0)
        b = a if alone else np.flatnonzero(side == 1)
        links, low = np.zeros(len(ids), np.int64), before.copy()
        if len(a) and len(b):
            values, places = np.unique(np.concatenate([grams[k] for k in b]), return_inverse=True)
            sizes = np.array([len(grams[k]) for k in b])
            places = np.split(places, np.cumsum(sizes)[:-1])
            mark = np.zeros(len(values), bool)
            for n, k in enumerate(a):
                own = len(grams[k])
                possible = 100 * np.minimum(sizes, own) >= percent * np.maximum(sizes, own)
                if alone:
                    possible[: n + 1] = False
                if not count_links:
                    possible &= low[b] != low[k]
                others = np.flatnonzero(possible)
                if not len(others):
                    continue
                at = np.minimum(np.searchsorted(values, grams[k]), len(values) - 1)
                at = at[values[at] == grams[k]]
                mark[at] = True
                starts = np.cumsum(sizes[others]) - sizes[others]
                common = np.add.reduceat(mark[np.concatenate([places[j] for j in others])], starts, dtype=np.int64)
                mark[at] = False
                found = b[others[100 * common >= percent * (own + sizes[others] - common)]]
                if len(found):
                    links[k] += copies[found].sum()
                    links[found] += copies[k]
                    joined = np.unique(low[np.append(found, k)])
                    low[np.isin(low, joined)] = joined[0]
        if count_links:
            told = np.flatnonzero(links)
        else:
            told = np.unique(before, return_index=True)[1]
            told = told[low[told] != before[told]]
        return pa.table({"set": (ids if count_links else before)[told], "low": low[told], "links": links[told]})

    return run


def document_sets(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, set, size, seen)``: hash and size of every document's set, and the n-grams that step 2 looks at."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = list(gram_sets(batch["text"], width))
            names = [set_hash(s) for s in sets]
            seen = [s[: np.searchsorted(s, np.uint64(int(SEEN * 2**64)))].view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(names, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), lists(seen, pa.int64())],
                ["id", "set", "size", "seen"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, set long, size long, seen array<long>")


def _candidates(sets: DataFrame, seen: DataFrame, percent: int) -> DataFrame:
    """The sets left after step 2: those not known to have too many n-grams of their own."""
    single = (
        seen.select("set", F.explode("seen").alias("gram")).groupBy("gram")
        .agg(F.min("set").alias("set"), F.max("set").alias("last")).where("set = last")
        .groupBy("set").agg(F.count("*").alias("own"))
    )
    return (
        sets.join(single, "set", "left").where("size > 0")
        .where(100 * (F.col("size") - F.coalesce("own", F.lit(0))) >= percent * F.col("size")).drop("own")
    )


def _shared_grams(full: DataFrame) -> DataFrame:
    """``(set, size, rare, frequent)``: the n-grams that other sets have too, the rare ones from rare to frequent."""
    grams = full.select("set", F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").count().where("count > 1")
    found = grams.join(counts, "gram").groupBy("set").agg(
        F.sort_array(F.collect_list(F.when(F.col("count") <= RARE, F.struct("count", "gram")))).getField("gram").alias("rare"),
        F.collect_list(F.when(F.col("count") > RARE, F.col("gram"))).alias("frequent"))
    return found.join(full.select("set", "size"), "set")


def _meetings(shared: DataFrame, threshold: Threshold) -> DataFrame:
    """Pairs ``(a, b)`` that tie together all sets with a common index key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns = zip(batch["size"].to_pylist(), arrays_of(batch["rare"]), arrays_of(batch["frequent"]))
            keys = [signatures(n, r.view(np.uint64), f.view(np.uint64), threshold).view(np.int64) for n, r, f in columns]
            ids = np.repeat(batch["set"].to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate([*keys, np.empty(0, np.int64)]), pa.int64())], ["set", "key"])

    keys = stage(shared.mapInArrow(run, "set long, key long"), "index")
    first = keys.groupBy("key").agg(F.min("set").alias("a"), F.max("set").alias("last")).where("a <> last")
    return keys.join(first, "key").select("a", F.col("set").alias("b")).where("a <> b").distinct()


def _compared(blocks: DataFrame, full: DataFrame, keys: list[str], percent: int, count_links: bool = False) -> DataFrame:
    """``(set, low, links)`` from comparing the sets of each of the ``blocks``."""
    rows = blocks.join(full.select("set", "copies", "grams"), "set")
    return rows.groupBy(*keys).applyInArrow(_compare(percent, count_links), "set long, low long, links long")


def _blocks() -> Column:
    """Number of blocks for a group of sets."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_GRAMS)).cast("int")


def _against_all(members: DataFrame, full: DataFrame, percent: int, count_links: bool = False) -> DataFrame:
    """Compares the blocks of each cluster whose sizes allow links, but for two blocks of ``tied`` sets."""
    kinds = members.groupBy("component", "band", "tied").agg(_blocks().alias("parts"))
    kinds = kinds.groupBy("component").agg(F.collect_list(F.struct("band", "tied", "parts")).alias("kinds"))
    own = "named_struct('band', band, 'tied', tied, 'part', int(pmod(set, filter(kinds, k -> k.band = band AND k.tied = tied)[0].parts)))"
    partners = """
        flatten(transform(
          filter(kinds, k -> abs(k.band - band) <= 1 AND NOT (k.tied AND tied)),
          k -> transform(sequence(0, k.parts - 1), j -> named_struct('band', k.band, 'tied', k.tied, 'part', j))))
    """
    pairs = f"transform({partners}, other -> struct(least(own, other) AS a, greatest(own, other) AS b, int(own > other) AS side))"
    blocks = members.join(kinds, "component").withColumn("own", F.expr(own)).select("component", "set", "low", F.inline(F.expr(pairs)))
    return _compared(blocks.withColumn("alone", F.expr("a = b")), full, ["component", "a", "b"], percent, count_links)


def _ties(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``(set, low)``: pairs that tie together all sets of each cluster that are connected by links."""
    parts = members.groupBy("component").agg(_blocks().alias("parts"))
    members = stage(members.join(parts, "component"), "members")
    everywhere = F.expr(f"parts > 1 AND pmod(xxhash64(set), {COMMON} * parts) = 0")
    block = F.when(everywhere, F.expr("sequence(0, parts - 1)")).otherwise(F.array(F.expr("int(pmod(set, parts))")))
    blocks = members.select("component", "set", "low", F.explode(block).alias("block"), F.lit(0).alias("side"), F.lit(True).alias("alone"))
    near = stage(_compared(blocks, full, ["component", "block"], percent).select("set", "low"), "near")
    large = members.where("parts > 1")
    if large.isEmpty():
        return near
    groups = connected_components(near.toDF("a", "b")).toDF("set", "group")
    large = stage(large.join(groups, "set", "left").withColumn("low", F.coalesce("group", "set")), "large-clusters")
    most = large.groupBy("component", "low").count().groupBy("component").agg(F.max_by("low", "count").alias("most"))
    rest = _against_all(large.join(most, "component").withColumn("tied", F.expr("low = most")), full, percent)
    return near.unionByName(rest.select("set", "low"))


def jaccard_components(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", count_links: bool = False
) -> DataFrame:
    """``(id, size, component)``, one row for every row of ``docs``, and ``links`` if these are to be counted.

    Two documents link when the Jaccard similarity of their sets of ``width``-word n-grams is at least
    ``percent`` / 100. ``component`` is the smallest id that is reachable over links, the own id included,
    ``links`` the number of documents linked with this one and ``size`` that of its set. Counting links takes time with
    the square of a group of near copies. Documents without words, null texts included, link with nothing. Repeated rows are documents of their own that link with each
    other. A row without an id links with equal sets only. Sets and n-grams are compared by 64-bit hashes.
    """
    found = stage(document_sets(docs, width, id_col, text_col), "sets")
    sets = stage(found.groupBy("set").agg(F.min("id").alias("first"), F.first("size").alias("size"), F.count("*").alias("copies")), "distinct-sets")
    largest = sets.agg(F.max("size")).first()[0] or 0
    threshold = Threshold(percent, largest)

    candidates = _candidates(sets, found, percent).where("first IS NOT NULL")
    ids = broadcast_if_small(candidates.select(F.col("first").alias("id"), "set", "size", "copies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = list(gram_sets(batch["text"], width))
            own = pa.array([set_hash(s) == k for s, k in zip(sets, batch["set"].to_pylist())], pa.bool_())  # ids may repeat
            grams = lists([s.view(np.int64) for s in sets], pa.int64())
            columns = [*(batch[c] for c in ("set", "size", "copies")), grams]
            yield pa.RecordBatch.from_arrays(columns, ["set", "size", "copies", "grams"]).filter(own)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ids, "id").drop("id")
    full = stage(texts.mapInArrow(run, "set long, size long, copies long, grams array<long>").dropDuplicates(["set"]), "grams")
    clusters = connected_components(_meetings(_shared_grams(full), threshold))
    edges = F.array(*(F.lit(int(e)) for e in threshold.edges))
    members = full.join(clusters.withColumnRenamed("node", "set"), "set").select(
        "component", "set", "size", F.size(F.filter(edges, lambda e: e <= F.col("size"))).alias("band"), F.col("set").alias("low"))
    if count_links:
        links = stage(_against_all(members.withColumn("tied", F.lit(False)), full, percent, count_links), "linked")
    else:
        links = _ties(members, full, percent)
    joined = connected_components(links.select(F.col("set").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "set")
    named = joined.join(sets.select("set", "first"), "set")
    names = named.groupBy("component").agg(F.min("first").alias("name"))
    per_set = named.join(names, "component").select("set", "name")
    component = F.when(F.col("size") == 0, F.col("id")).otherwise(F.coalesce("name", "first")).alias("component")
    columns = ["id", "size", component]
    if count_links:
        per_set = per_set.join(links.groupBy("set").agg(F.sum("links").alias("more")), "set", "left")
        columns.append(F.when(F.col("size") == 0, F.lit(0)).otherwise(F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("links"))
    return found.select("id", "set", "size").join(sets.select("set", "first", "copies"), "set").join(per_set, "set", "left").select(*columns)
