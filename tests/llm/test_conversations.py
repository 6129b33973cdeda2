import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from scoreflow.llm import conversations
from scoreflow.llm.conversations import Grammar, conversation_digests, learned_grammar, repair

SOUND = re.compile("(s?(ua)+)?")


def faults(rows):
    """The first fault of each (role, text)."""
    out = []
    for k, (role, text) in enumerate(rows):
        seen = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not seen else "duplicate" if (role, text) in rows[:k] else "truncated" if seen[-1] not in ".!?" else "")
    return out


def cheapest(rows):
    """(cost, audit, messages) by trying edits in order of cost and audit, with nothing but the pattern to go by."""
    wrong, queue = faults(rows), [(0, "", 0, ())]
    while True:
        cost, audit, done, out = heapq.heappop(queue)
        if done == len(rows) and SOUND.fullmatch("".join(role[:1] or "-" for role, _ in out)):
            return cost, audit, list(out)
        options = [(3, "I", done, (role, "")) for role in ("user", "assistant")]
        if done < len(rows):
            role, text = rows[done]
            options.append((4, "D", done + 1, None))
            if wrong[done] not in ("blank", "duplicate"):
                extra = 3 * (wrong[done] == "truncated")
                options += [(extra, "K", done + 1, (role, text)), *((3 + extra, "R", done + 1, (new, text)) for new in ("user", "assistant"))]
        for price, edit, then, message in options:
            new = out if message is None else (*out, message)
            roles = "".join(role[:1] or "-" for role, _ in new)
            if SOUND.fullmatch(roles) or SOUND.fullmatch(roles + "a") or SOUND.fullmatch(roles + "ua"):
                heapq.heappush(queue, (cost + price, audit + edit, then, new))


def expected(rows):
    turns = [t for t, *_ in rows if t is not None]
    ordered = [(r or "", x or "") for _, r, x in sorted(rows, key=lambda m: (m[0] is not None, m[0] or 0, m[1] or "", m[2] or ""))]
    cost, audit, out = cheapest(ordered)
    wrong = faults(ordered)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(ordered, ordered[1:])]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(wrong.count(w) for w in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest())


def test_cheapest_repairs(spark, monkeypatch):
    # Made-up messages of few kinds, so that faults and ties are common.
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Hi.", "Yes!", "No? \n", "cut", "", " \t", None, "é", "Hi.\x00", "\xa0"]
    made = {i: [(rng.choice([None, *range(9)]), rng.choice(roles[: rng.choice([2, 3, 6])]), rng.choice(texts)) for _ in range(rng.randint(1, 7))] for i in range(300)}
    made[None] = [(0, "user", "a."), (0, "user", "a."), (2**62, "assistant", "b.")]
    df = spark.createDataFrame([(i, *m) for i, rows in made.items() for m in rows], "conv_id long, turn long, role string, text string")
    monkeypatch.setattr(conversations, "learned_grammar", lambda segments: learned_grammar(segments, share=0.01))
    found, messages = repair(df.selectExpr("*", "1 AS part", "2 AS symbols").repartition(6))
    digests = {r.id: r.sha256 for r in conversation_digests(messages).collect()}
    assert {r.id: (*r[1:], digests[r.id]) for r in found.collect()} == {i: expected(rows) for i, rows in made.items()}


@pytest.fixture
def many_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_a_long_conversation_is_split(spark, many_partitions):
    n = 20_000
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    text = F.when(F.col("id") == 7000, "x" * 3_000_000 + ".").when(F.col("id") % 5000 == 4999, "again.").otherwise(F.concat("id", F.lit(".")))
    rows = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"), text.alias("text"))
    found, messages = repair(rows)
    (row,) = found.collect()
    # Without a repeated message of the assistant, the user's one before it needs an answer.
    want = "".join("DI" if t % 5000 == 4999 and t > 4999 else "K" for t in range(n))
    assert (row.duplicate, row.cost) == (3, 3 * 7) and row.audit == want
    assert messages.select("part").distinct().count() > 1 and messages.agg(F.max(F.size("messages"))).first()[0] <= conversations.SEGMENT_ROWS + 1
    lines = [f"{'user' if t % 2 == 0 else 'assistant'}:" + ("x" * 3_000_000 + "." if t == 7000 else "again." if t == 4999 else "" if t % 5000 == 4999 else f"{t}.") for t in range(n)]
    assert conversation_digests(messages).first()["sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_rules_change_nothing():
    rng = random.Random(3)
    first = conversations.FIRST_RULE
    plain, ruled = Grammar([]), Grammar(["AB", "BC", chr(first) + chr(first + 1), "BB", chr(first + 3) + "B", "CB", chr(first + 5) * 2])
    for _ in range(2000):
        parts = ["".join(rng.choice("ABCDEFGJKMN" if rng.random() < 0.2 else "BC") for _ in range(rng.randint(1, 20))) for _ in range(rng.randint(1, 3))]
        assert ruled.repair(parts) == plain.repair(parts)
        assert "".join(edits for _, edits in plain.repair(parts)[1]) == plain.repair(["".join(parts)])[1][0][1]


def test_no_messages(spark):
    found, messages = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.collect() == [] and conversation_digests(messages).collect() == []
