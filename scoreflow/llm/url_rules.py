"""Allowing and blocking URLs by rules for hosts and paths.

Rules are kept in a trie: the labels of the host from right to left, then the segments of the path. Every task gets the
trie and walks it once for each URL, so pages are judged where they are. The longest rule that fits decides: first the
one for the most specific host, then the one with the longest path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.session import stage

#: Rules in one trie. With more of them, pages are judged by one trie after the other, and the longest rule of all wins.
RULES_AT_ONCE = 200_000

FOUND = "struct<labels:int,length:int,action:string,rule:string>"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class RuleTrie:
    """Finds the longest of many rules ``(action, host, path)`` for a host and a path.

    Nodes are numbers and the edges between them one flat dictionary. A path segment carries its slash in front, so it
    is never taken for a host label. The last piece of a rule's path may end within a segment of a URL.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.edges: dict[tuple[int, str], int] = {}
        self.ends: dict[int, dict[str, tuple[str, str]]] = {}
        for action, host, path in rules:
            *whole, last = path.split("/")
            node = 0
            for step in [*self._labels(host), *("/" + segment for segment in whole)]:
                node = self.edges.setdefault((node, step), len(self.edges) + 1)
            ends = self.ends.setdefault(node, {})
            ends[last] = max(ends.get(last, ("", "")), (action, host + path))  # "block" comes after "allow"
        self.lengths = {node: sorted({len(last) for last in ends}, reverse=True) for node, ends in self.ends.items()}

    @staticmethod
    def _labels(host: str) -> list[str]:
        return host.split(".")[::-1] if host else []

    def _longest_path(self, node: int | None, path: str) -> tuple[str, str] | None:
        found, begin = None, 0
        while node is not None:
            end = path.find("/", begin)
            segment = path[begin:] if end < 0 else path[begin:end]
            for length in self.lengths.get(node, ()):
                if length <= len(segment) and (rule := self.ends[node].get(segment[:length])):
                    found = rule
                    break
            node, begin = self.edges.get((node, "/" + segment)) if end >= 0 else None, end + 1
        return found

    def find(self, host: str, path: str) -> dict | None:
        """The longest rule that fits, and how long it is; None if none does."""
        nodes = [0]
        for label in self._labels(host):
            if (node := self.edges.get((nodes[-1], label))) is None:
                break
            nodes.append(node)
        for labels in range(len(nodes) - 1, -1, -1):
            if found := self._longest_path(nodes[labels], path):
                return {"labels": labels, "length": len(found[1]), "action": found[0], "rule": found[1]}
        return None


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL: what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case, and what
    comes then up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _longest_rule(trie: Broadcast[RuleTrie]) -> Callable[..., Column]:
    """Function of a host and a path column that gives the longest rule of the trie."""
    kind = pa.struct([("labels", pa.int32()), ("length", pa.int32()), ("action", pa.string()), ("rule", pa.string())])

    @F.arrow_udf(FOUND)
    def longest(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([trie.value.find(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())], kind)

    return longest


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)``, one row for every row of ``pages``; its other columns are not read.

    ``rules`` has the columns ``action`` (``allow`` or ``block``), ``host`` and ``path``. A rule fits its host and all
    hosts below it if the path of the URL begins with the rule's; one without a host fits every host. Null counts as
    empty in a rule, and one without an action is ignored. Of an allowing and a blocking rule for the same place, the
    blocking one counts. ``rule`` is host and path of the rule that decided; it is null where none fits, and ``default``
    is the verdict then. Repeated rows are judged each for itself.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.lit(None).cast(FOUND).alias("best"))
    rules = stage(rules.where("action IS NOT NULL").select(
        "action", F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path")).distinct(), "url-rules")
    parts = -(-rules.count() // RULES_AT_ONCE)
    for part in range(parts):
        chosen = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(parts)) == part)
        trie = spark.sparkContext.broadcast(RuleTrie(map(tuple, chosen.toLocalIterator())))
        rows = rows.withColumn("best", F.greatest("best", _longest_rule(trie)("host", "path")))
        if parts > 1:
            rows = stage(rows, "judged")  # one trie at a time
    return rows.select("id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict"))
