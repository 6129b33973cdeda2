"""A Merkle manifest of a table: one root digest that vouches for every row, and a witness for each.

Rows are leaves. Those of one group, such as a source, form a tree in order of their ids: runs of 16 nodes are hashed
to the node above them until one is left. The groups' roots form a tree of their own in the same way.

Leaves are appended from left to right in aligned blocks, each in a task of its own. A leaf's witness grows while its
subtree is open: whenever a run closes, all leaves below it get the siblings of their node there. The roots of blocks
are appended further up like leaves, and what they learn there extends the witnesses of all leaves of the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.session import stage


class Shape(NamedTuple):
    """How many nodes a run has, and how many levels a block."""

    width: int = 16
    levels: int = 3

    @property
    def block(self) -> int:
        """Leaves of a full block."""
        return self.width**self.levels


STEPS = "array<struct<before:string,after:string>>"
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def joined_digest(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Digest of a row: SHA-256 of its values one after the other, each as its length in bytes, a colon and its text
    in UTF-8, or ``-`` for null. So no two different rows are written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class OpenTree:
    """A tree that grows by one node at a time, with a witness for every leaf.

    ``witnesses[i]`` lists, from the bottom up, the digests before and after leaf i's node in each closed run.
    """

    def __init__(self, width: int) -> None:
        self.width = width
        self.witnesses: list[list[dict[str, str]]] = []
        self.runs: list[list[tuple[str, int]]] = [[]]  # of each level: digests, and the first leaf below each

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append((digest, first))
        if len(self.runs[level]) == self.width:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        begins = [first for _, first in run]
        # All that was appended so far lies below this level's runs, the last of which ends with the newest leaf.
        for k, (begin, end) in enumerate(zip(begins, [*begins[1:], len(self.witnesses)])):
            step = {"before": "".join(digests[:k]), "after": "".join(digests[k + 1 :])}
            for witness in self.witnesses[begin:end]:
                witness.append(step)
        self._add(level + 1, joined_digest("".join(digests)), begins[0])

    def finish(self, levels: int | None = None) -> str:
        """Closes what is open, and returns the root: after so many levels, by default as soon as one node is left."""
        level = 0
        while level < levels if levels is not None else len(self.runs[level]) != 1 or any(self.runs[level + 1 :]):
            if self.runs[level]:
                self._close(level)
            level += 1
        return self.runs[level][0][0]


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree``, ``id``, ``digest``) with ``place``, the number of each in its tree by id, and ``size``, that of the tree.

    Rows are sorted over all tasks, so a large tree is not in one of them; a small table of the trees' parts in each
    task says where these begin.
    """
    ordered = rows.repartitionByRange("tree", "id", "digest").sortWithinPartitions("tree", "id", "digest")
    ordered = stage(ordered.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "ordered-leaves")
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return ordered.join(parts, ["tree", "part"]).select("tree", (F.col("row") + F.col("shift")).alias("place"), "size", "id", "digest")


def _blocks(rows: DataFrame, shape: Shape) -> DataFrame:
    """``(tree, block, size, leaves)``: the successive rows of every block in one; ``size`` is that of the tree."""
    block = F.floor(F.col("place") / shape.block).alias("block")
    leaves = F.array_sort(F.collect_list(F.struct("place", "digest", "id"))).alias("leaves")
    return stage(rows.groupBy("tree", block, "size").agg(leaves), "leaf-blocks")


def _grown(leaves: pa.ListScalar, size: int, shape: Shape) -> tuple[OpenTree, str]:
    """The tree of a block, and its root: of a block that is part of a larger tree, the node at its full height."""
    tree = OpenTree(shape.width)
    for digest in leaves.values.field("digest").to_pylist():
        tree.append(digest)
    return tree, tree.finish(shape.levels if size > shape.block else None)


def _roots(blocks: DataFrame, shape: Shape) -> DataFrame:
    """``(tree, block, root, steps)``: the root of every block's tree, and the way there from the root of the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [_grown(leaves, size, shape)[1] for leaves, size in zip(batch["leaves"], batch["size"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("tree", "block", "size")), pa.array(roots, pa.string())], ["tree", "block", "size", "root"])

    roots = stage(blocks.mapInArrow(run, "tree string, block long, size long, root string"), "block-roots")
    whole = roots.where(F.col("size") <= shape.block).select("tree", "block", "root", F.array().cast(STEPS).alias("steps"))
    parts = roots.where(F.col("size") > shape.block)
    if parts.isEmpty():
        return whole
    further = _blocks(parts.select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / shape.block).alias("size"), F.col("block").alias("id"), F.col("root").alias("digest")), shape)
    return whole.unionByName(_witnesses(further, _roots(further, shape), shape).select("tree", F.col("id").alias("block"), "root", "steps"))


def _witnesses(blocks: DataFrame, roots: DataFrame, shape: Shape) -> DataFrame:
    """``(id, digest, steps)`` of every leaf and the other columns of ``roots``, whose ``steps`` lead on from each block."""
    found = blocks.join(roots, ["tree", "block"])
    kept = [c for c in roots.columns if c not in ("block", "steps")]
    kinds = dict(found.select(*kept, F.col("leaves")[0]["id"].alias("id")).dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (leaves, size, above) in enumerate(zip(batch["leaves"], batch["size"].to_pylist(), batch["steps"].to_pylist())):
                witnesses = _grown(leaves, size, shape)[0].witnesses
                for k in range(0, len(witnesses), 512):  # a witness takes some kilobytes
                    own = leaves.values.slice(k, 512)
                    steps = pa.array([witness + above for witness in witnesses[k : k + 512]], pa.list_(STEP))
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.repeat(batch[c][i], len(own)) for c in kept), own.field("id"), own.field("digest"), steps], [*kinds, "digest", "steps"])

    return found.mapInArrow(run, ", ".join(f"`{c}` {t}" for c, t in kinds.items()) + f", digest string, steps {STEPS}")


def manifest(rows: DataFrame, group_col: str = "source", id_col: str = "doc_id", digest_col: str = "digest", shape: Shape = Shape()) -> DataFrame:
    """``(group, id, leaf, subroot, root, steps)``, one row for every row of ``rows``.

    ``digest_col`` has the digest of each row (see ``row_digest``). ``subroot`` is the root of the row's group and
    ``root`` that of the table. ``steps`` is the witness: of each run on the way from the leaf to the root, the digests
    before and after the own node. Groups are ordered by their bytes in UTF-8, null first. Null ids come first in their
    group; rows with the same id follow each other by digest. ``id_col`` may name a struct that begins with the id and
    carries other columns along. ``shape`` says how many nodes are hashed
    together and how large the blocks are; the latter changes no digest. An empty table has no root and gives no rows. Other columns are not read.
    """
    # A group is named with a letter in front, so that null can be the empty name and come first.
    tree = F.coalesce(F.concat(F.lit("g"), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"))
    blocks = _blocks(_placed(stage(leaves, "leaves")), shape)
    subroots = stage(_roots(blocks, shape), "subroots")
    groups = _blocks(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("digest")).distinct()), shape)
    top = _witnesses(groups, _roots(groups, shape), shape).select(F.col("id").alias("tree"), "root", F.col("steps").alias("further"))
    ways = subroots.withColumnRenamed("root", "subroot").join(top, "tree").select("tree", "block", "subroot", "root", F.concat("steps", "further").alias("steps"))
    return _witnesses(blocks, stage(ways, "ways"), shape).select(
        F.when(F.col("tree") != "", F.substr("tree", F.lit(2))).alias("group"), "id", F.col("digest").alias("leaf"), "subroot", "root", "steps")


def witness_digest(steps: Column) -> Column:
    """Digest of a witness: of all its digests, from the bottom up and each run from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(digest: Column, steps: Column) -> Column:
    """The root that a row with this digest leads to by a witness. It is the manifest's only if the row is unchanged."""
    return F.aggregate(steps, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
