"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is a system message or none, then turns of user and assistant in pairs. Messages can be kept, given
another role, deleted or inserted, each at a price, and the cheapest edits are found by dynamic programming over the
position in that pattern.

Most conversations are damaged in one of few ways. So each is written as a string of symbols for role and fault, and
pairs of symbols that are frequent in all conversations become rules of a grammar (Re-Pair). Every rule gets one transfer
matrix, made from those of its two parts: the price of passing its messages from each position to each other one, and
how. A conversation is then solved in a few steps, one for each symbol that is left of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.rows import broadcast_if_small
from scoreflow.llm.words import in_slices
from scoreflow.session import stage

#: Symbols of single messages: four for each fault (none, truncated, blank, duplicate), one of them for each role.
SYMBOLS = "ABCDEFGHIJKLMNOP"
ROLES = "sua"  # initials; the fourth symbol is for any other role
TRUNCATED, BLANK, DUPLICATE = 1, 2, 3
#: First character of the grammar's own symbols.
FIRST_RULE = 0x100

KEEP, REROLE, DELETE, INSERT, TRUNCATION = 0, 3, 4, 3, 3
SPACES = " \t\n\x0b\f\r"

#: Positions in the pattern: at the start, after the system message, after a user's and after an assistant's.
POSITIONS = range(4)
AFTER = {"s": 1, "u": 2, "a": 3}
#: Where an inserted message leads from each position, and what is missing at the end.
NEXT = (2, 2, 3, 2)
ENDINGS = (0, 2, 1, 0)

MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

#: Messages in a segment of a conversation, and about how many characters.
SEGMENT_ROWS, SEGMENT_SIZE = 512, 1 << 20


class Transfer(NamedTuple):
    """For each position before some messages and each one after them: the least cost, how the edits compare with those
    that lead elsewhere from the same position (in ASCII), and the position between its two parts, or the edits of a
    single message.

    Edits for the same messages end with one of these, so none begins with all of another, and comparing the first parts
    decides unless they are the same.
    """

    cost: list[list[float]]
    rank: list[list[int]]
    way: list[list]


def _ranked(cost: list[list[float]], way: list[list], order) -> Transfer:
    rank = [[0] * 4 for _ in POSITIONS]
    for p in POSITIONS:
        for n, q in enumerate(sorted((q for q in POSITIONS if cost[p][q] < inf), key=lambda q: order(p, q))):
            rank[p][q] = n
    return Transfer(cost, rank, way)


def single(symbol: str) -> Transfer:
    """Transfer of one message: insertions before it, then what becomes of it."""
    fault, role = divmod(SYMBOLS.index(symbol), 4)
    best = [[(inf, "")] * 4 for _ in POSITIONS]
    for p in POSITIONS:
        at = p
        for inserted in range(3):
            extra = TRUNCATION if fault == TRUNCATED else 0
            options = [(DELETE, "D", at)]
            if fault not in (BLANK, DUPLICATE):
                options.append((REROLE + extra, "R", NEXT[at]))
                if role < 3 and (at == 0 if role == 0 else at != 2 if role == 1 else at == 2):
                    options.append((KEEP + extra, "K", AFTER[ROLES[role]]))
            for cost, edit, q in options:
                best[p][q] = min(best[p][q], (INSERT * inserted + cost, "I" * inserted + edit))
            at = NEXT[at]
    way = [[edits for _, edits in row] for row in best]
    return _ranked([[cost for cost, _ in row] for row in best], way, lambda p, q: way[p][q])


def product(a: Transfer, b: Transfer) -> Transfer:
    """Transfer of the messages of ``a`` followed by those of ``b``."""
    cost, way = [[inf] * 4 for _ in POSITIONS], [[0] * 4 for _ in POSITIONS]
    for p in POSITIONS:
        for q in POSITIONS:
            cost[p][q], _, way[p][q] = min((a.cost[p][k] + b.cost[k][q], a.rank[p][k], k) for k in POSITIONS)
    return _ranked(cost, way, lambda p, q: (a.rank[p][way[p][q]], b.rank[way[p][q]][q]))


class Grammar:
    """Rules that each stand for two symbols, with the transfers of all symbols."""

    def __init__(self, rules: list[str]):
        self.rules = rules
        self.transfers = {symbol: single(symbol) for symbol in SYMBOLS}
        for k, (a, b) in enumerate(rules):
            self.transfers[chr(FIRST_RULE + k)] = product(self.transfers[a], self.transfers[b])
        self.compressed = lru_cache(100_000)(self._compressed)
        self.edits = lru_cache(100_000)(self._edits)

    def _compressed(self, symbols: str) -> str:
        for k, pair in enumerate(self.rules):
            if len(symbols) == 1:
                break
            symbols = symbols.replace(pair, chr(FIRST_RULE + k))
        return symbols

    def _edits(self, symbol: str, p: int, q: int) -> str:
        """The cheapest edits for the messages behind a symbol, between two positions."""
        out, open_ = [], [(symbol, p, q)]
        while open_:
            symbol, p, q = open_.pop()
            way = self.transfers[symbol].way[p][q]
            if isinstance(way, str):
                out.append(way)
            else:
                a, b = self.rules[ord(symbol) - FIRST_RULE]
                open_ += [(b, way, q), (a, p, way)]
        return "".join(out)

    def repair(self, segments: list[str]) -> tuple[int, list[tuple[int, str]]]:
        """Least cost for a conversation, and of each segment the position at its start and the edits."""
        steps = [(n, symbol) for n, symbols in enumerate(segments) for symbol in self.compressed(symbols)]
        cost, rank, back = [0.0, inf, inf, inf], [0] * 4, []
        for _, symbol in steps:
            t = self.transfers[symbol]
            best = [min((cost[k] + t.cost[k][q], rank[k], t.rank[k][q], k) for k in POSITIONS) for q in POSITIONS]
            order = sorted(POSITIONS, key=lambda q: best[q][1:3])
            cost, rank = [b[0] for b in best], [order.index(q) for q in POSITIONS]
            back.append(bytes(b[3] for b in best))
        total, _, q = min((cost[q] + INSERT * ENDINGS[q], rank[q], q) for q in POSITIONS)
        found = [(0, ["I" * ENDINGS[q]] if n == len(segments) - 1 else []) for n in range(len(segments))]
        for (n, symbol), origins in zip(reversed(steps), reversed(back)):
            p = origins[q]
            found[n][1].append(self.edits(symbol, p, q))
            found[n] = (p, found[n][1])
            q = p
        return int(total), [(p, "".join(reversed(edits))) for p, edits in found]


@lru_cache(2)
def grammar_of(rules: tuple[str, ...]) -> Grammar:
    """The grammar with these rules, made once in every Python worker."""
    return Grammar(list(rules))


def learned_grammar(sequences: DataFrame, share: float = 0.001, rounds: int = 12) -> list[str]:
    """Rules for the pairs of symbols that are frequent in the column ``symbols`` of ``sequences``.

    In every round, all pairs of successive symbols are counted, and those that make up at least ``share`` of all become
    rules, the most frequent first, unless they overlap with one that did. Rules make the repair faster and change no result.
    """
    now = stage(sequences.groupBy("symbols").agg(F.count("*").alias("n")), "symbol-strings")
    rules: list[str] = []
    for _ in range(rounds):
        total = now.agg(F.sum(F.col("n") * (F.length("symbols") - 1))).first()[0]
        pairs = now.select(F.explode(F.regexp_extract_all("symbols", F.lit("(?=(..))"), 1)).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n"))
        begins, ends, new = set(), set(), []
        for pair, _ in pairs.where(F.col("n") >= share * (total or 0)).orderBy(F.desc("n"), "pair").collect():  # 1 / share at most
            if pair[0] not in ends and pair[1] not in begins:
                begins.add(pair[0])
                ends.add(pair[1])
                new.append(pair)
        if not new:
            break
        ruled = F.array(*(F.lit(pair + chr(FIRST_RULE + k)) for k, pair in enumerate(new, len(rules))))
        symbols = F.aggregate(ruled, F.col("symbols"), lambda s, rule: F.replace(s, F.left(rule, F.lit(2)), F.right(rule, F.lit(1))))
        rules += new
        now = stage(now.select(symbols.alias("symbols"), "n"), "symbol-strings")
    return rules


def _judged(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of their own fault, and ``later`` if an earlier turn had the same role and text."""
    text = F.rtrim("text", F.lit(SPACES))
    fault = F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    rows = rows.withColumn("digest", F.md5(F.col("text").cast("binary")))
    same = ["conversation", "role", "digest"]
    repeated = rows.groupBy(same).agg(F.min(turn).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(broadcast_if_small(repeated), same, "left").select(
        "conversation", "turn", "role", "text", fault.alias("fault"), F.coalesce(turn > F.col("first"), F.lit(False)).alias("later"))


def _segments(rows: DataFrame) -> DataFrame:
    """``(conversation, part, nth, symbols, messages)``: successive messages of a conversation, up to some hundreds.

    Messages are sorted over all tasks, so a long conversation is not in one of them. ``part`` and ``nth`` put the segments in order.
    """
    kind = dict(rows.dtypes)["conversation"]
    order = ["conversation", "turn", "role"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made, found, size, before = TaskContext.get().partitionId(), 0, [], 0, None
        for batch in in_slices(batches):
            kinds = pa.schema([batch.schema.field("conversation"), ("part", pa.int32()), ("nth", pa.int64()), ("symbols", pa.string()), ("messages", MESSAGES)])
            for row in batch.to_pylist():
                key = (row["conversation"], row["turn"], row["role"], row["text"])
                fault = DUPLICATE if row["fault"] != BLANK and (row["later"] or key == before) else row["fault"]
                last = found[-1] if found else None
                if last is None or last["conversation"] != row["conversation"] or len(last["messages"]) == SEGMENT_ROWS or size > SEGMENT_SIZE:
                    if size > SEGMENT_SIZE or len(found) == 1000:
                        yield pa.RecordBatch.from_pylist(found, kinds)
                        found, size = [], 0
                    last = {"conversation": row["conversation"], "part": part, "nth": made, "symbols": "", "messages": []}
                    found.append(last)
                    made += 1
                last["symbols"] += SYMBOLS[4 * fault + ROLES.find(row["role"][:1] or "-") % 4]
                last["messages"].append({"role": row["role"], "text": row["text"]})
                size, before = size + len(row["text"]), key
        if found:
            yield pa.RecordBatch.from_pylist(found, kinds)

    # The beginning of a text is enough to deal messages of one turn out in order.
    dealt = rows.repartitionByRange(*order, F.left("text", F.lit(50))).sortWithinPartitions(*order, "text")
    return dealt.mapInArrow(run, f"conversation {kind}, part int, nth long, symbols string, messages array<struct<role:string,text:string>>")


def _repaired(segments: DataFrame, rules: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Of each conversation its symbols, cost and edits; and of each segment the position at its start and the edits."""
    parts = F.array_sort(F.collect_list(F.struct("part", "nth", "symbols")))
    whole = segments.groupBy("conversation").agg(parts.alias("parts"))
    piece = pa.struct([("part", pa.int32()), ("nth", pa.int64()), ("position", pa.int32()), ("edits", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = grammar_of(rules)
        for batch in in_slices(batches):
            costs, pieces = [], []
            for parts in batch["parts"].to_pylist():
                cost, edits = grammar.repair([p["symbols"] for p in parts])
                costs.append(cost)
                pieces.append([{"part": p["part"], "nth": p["nth"], "position": at, "edits": e} for p, (at, e) in zip(parts, edits)])
            symbols = pa.array(["".join(p["symbols"] for p in parts) for parts in batch["parts"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["conversation"], symbols, pa.array(costs, pa.int64()), pa.array(pieces, pa.list_(piece))], ["conversation", "symbols", "cost", "pieces"])

    found = stage(whole.mapInArrow(run, f"conversation {dict(segments.dtypes)['conversation']}, symbols string, cost long, "
                                        "pieces array<struct<part:int,nth:long,position:int,edits:string>>"), "repairs")
    return found.select("conversation", "symbols", "cost", F.array_join("pieces.edits", "").alias("audit")), found.select(F.inline("pieces"))


def edited(messages: list[dict], position: int, edits: str) -> list[dict]:
    """Successive messages after their edits. Inserted messages have no text."""
    out, rest = [], iter(messages)
    for edit in edits:
        message = {"role": "", "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            message = {"role": "assistant" if NEXT[position] == AFTER["a"] else "user", "text": message["text"]}
        out.append(message)
        position = AFTER[message["role"][0]]
    return out


def repair(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation and the cheapest repair, and the messages after it.

    The first result has a row for each id: ``(id, gaps, blank, duplicate, truncated, illegal, cost, audit)``. ``gaps`` counts the
    turns that are missing between the first and the last. A message is ``blank`` without any character but white space,
    else ``duplicate`` if role and text came before, else ``truncated`` if it does not end with ``.``, ``!`` or ``?``; ``illegal`` counts
    successive roles that may not follow each other. ``audit`` has a letter for every edit in order: K (keep), R (other
    role), D (delete), I (insert); of equally cheap repairs it is the first in ASCII.

    The second one is ``(id, part, nth, messages)``: the repaired messages in pieces, ordered by ``part`` and ``nth``.

    Messages are ordered by turn, missing ones first, then by role and text. A null role or text is empty, and a role that
    does not begin with s, u or a fits nowhere. Messages without an id are one conversation. Other columns are not read.
    """
    rows = rows.select(
        F.struct(F.col(id_col).alias("id")).alias("conversation"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    segments = stage(_segments(_judged(rows)), "segments")
    repairs, pieces = _repaired(segments, tuple(learned_grammar(segments)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns = (batch[c].to_pylist() for c in ("messages", "position", "edits"))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "part", "nth")), pa.array([edited(*c) for c in zip(*columns)], MESSAGES)], ["id", "part", "nth", "messages"])

    joined = segments.join(broadcast_if_small(pieces), ["part", "nth"]).select("conversation.id", "part", "nth", "messages", "position", "edits")
    messages = joined.mapInArrow(apply, f"id {dict(joined.dtypes)['id']}, part int, nth long, messages array<struct<role:string,text:string>>")

    span = F.try_subtract(F.max("turn"), F.min("turn")) + 1 - F.count_distinct("turn")
    gaps = rows.groupBy("conversation").agg(F.coalesce(span, F.lit(0)).alias("gaps"))

    def count(fault: int) -> Column:
        return F.length("symbols") - F.length(F.translate("symbols", SYMBOLS[4 * fault : 4 * fault + 4], ""))

    roles = F.translate("symbols", SYMBOLS, (ROLES + "-") * 4)
    illegal = F.length("symbols") - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    return repairs.join(gaps, "conversation").select(
        "conversation.id", "gaps", count(BLANK).cast("long").alias("blank"), count(DUPLICATE).cast("long").alias("duplicate"),
        count(TRUNCATED).cast("long").alias("truncated"), illegal.cast("long").alias("illegal"), "cost", "audit"), messages


def conversation_digests(messages: DataFrame) -> DataFrame:
    """``(id, sha256)`` of every conversation's ``role:text`` lines, from the pieces that ``repair`` returns.

    A digest has to read its messages in order, so each conversation is read in one task, but never held there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, digest, empty = [], [], None, True
        for batch in in_slices(batches):
            kind = batch.schema.field("id").type
            for id_, messages in zip(batch["id"].to_pylist(), batch["messages"].to_pylist()):
                if digest is None or id_ != ids[-1]:
                    if digest is not None:
                        digests.append(digest.hexdigest())
                    if len(digests) >= 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], ["id", "sha256"])
                        ids, digests = [], []
                    ids.append(id_)
                    digest, empty = hashlib.sha256(), True
                for message in messages:
                    digest.update(("" if empty else "\n").encode() + f"{message['role']}:{message['text']}".encode())
                    empty = False
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array([*digests, digest.hexdigest()])], ["id", "sha256"])

    ordered = messages.repartition("id").sortWithinPartitions("id", "part", "nth").select("id", "messages")
    return ordered.mapInArrow(run, f"id {dict(ordered.dtypes)['id']}, sha256 string")
