import numpy as np
import pytest

from scoreflow.llm.section_tokens import section_tokens
from scoreflow.llm.tokens import ranks_path, tokenizer

TEXTS = ["one two\nthree\n\n\nfour five", "", None, "\n", "日本語\nテスト 🙂🙂\n é", "no break", "a\n" * 3000, "word " * 50_000, "\r\n x \t\n\n"]


def by_rule(text, sections, rule):
    """Tokens of each section, from looking at every character of every token."""
    known = tokenizer(ranks_path())
    owners, at = [], 0  # for each token, the characters it has a byte of
    character = [k for k, c in enumerate(text) for _ in c.encode()]
    for token in known.encode_ordinary(text):
        size = len(known.decode_single_token_bytes(token))
        owners.append(sorted(set(character[at : at + size])))
        at += size
    pick = {"first": lambda o: o[:1], "last": lambda o: o[-1:], "share": lambda o: o}[rule]
    return [sum(sum(b <= c < e for c in pick(o)) / len(pick(o)) for o in owners) for b, e in sections]


@pytest.mark.parametrize("rule", ["first", "last", "share"])
def test_given_sections(spark, rule):
    rng = np.random.default_rng(4)
    rows = []
    for i, text in enumerate(t for t in TEXTS if len(t or "") < 10_000):
        pairs = [(int(a), int(max(a, b))) for a, b in rng.integers(0, len(text or "") + 3, (5, 2))]
        rows.append((i, text, pairs))
    df = spark.createDataFrame([(i, t, [*p, None, (None, 3)]) for i, t, p in rows], "doc_id int, text string, tokens array<struct<b:int,e:int>>")
    got = {}
    for r in section_tokens(df, "tokens", rule).orderBy("id", "section").collect():
        got.setdefault(r["id"], []).append(r["tokens"])
    assert set(got) == {i for i, _, _ in rows}
    for i, text, pairs in rows:
        assert got[i] == pytest.approx(by_rule(text or "", pairs, rule), abs=1e-6)


def test_lines_add_up_to_the_text(spark):
    df = spark.createDataFrame([*enumerate(TEXTS), (None, "x\ny")], "doc_id int, text string")
    rows = section_tokens(df).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r["section"], r["begin"], r["end"], r["tokens"]) for r in rows if r["id"] == i)
        assert sum(r[3] for r in own) == len(tokenizer(ranks_path()).encode_ordinary(text or ""))
        assert "".join(text[b:e] for _, b, e, _ in own) == (text or "") if own else not text
    assert sum(r["id"] is None for r in rows) == 2
    assert section_tokens(df.where("false")).count() == 0


def test_very_long_white_space(spark):
    df = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b\nc"), (2, "a b\nc")], "doc_id int, text string")
    got = {(r["id"], r["section"]): r["tokens"] for r in section_tokens(df).collect()}
    assert got[1, 0] > got[2, 0] == 3 and got[1, 1] == got[2, 1] == 1
