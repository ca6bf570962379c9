"""Exact duplicates, spelling groups and conversation repair on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from continuum.llm import content_sort, spelling, turns


def write(spark, tmp_path, rows, schema):
    path = str(tmp_path / "rows")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("keep_largest", [False, True])
def test_exact_duplicates(spark, tmp_path, keep_largest):
    long_text = "word " * 200_000
    rows = [(i, "the same line") for i in range(400)] + [(1000 + i, f"line {i}") for i in range(50)]
    rows += [(2000, None), (2001, ""), (2002, long_text), (2003, long_text + "."), (2004, long_text), (None, "line 7"), (None, "alone"), (2005, " "), (2006, " ")]
    rows += [(2007, "twice"), (2007, "twice")]
    docs = write(spark, tmp_path, [(i, t, "x", 1, "y") for i, t in rows], "doc_id long, text string, digest string, run int, content string")
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    best = {t: (max if keep_largest else min)([i for i in ids if i is not None], default=None) for t, ids in groups.items()}
    want = Counter((i, best[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    got = content_sort.exact_duplicates(docs, keep_largest=keep_largest).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.digest) for r in got) == want
    kept = Counter(r.digest for r in got if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)


def test_exact_duplicates_after_normalizing(spark, tmp_path):
    docs = write(spark, tmp_path, [(1, " One "), (2, "one"), (3, "two")], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.kept) for r in content_sort.exact_duplicates(docs, F.lower(F.btrim("text"))).collect()}
    assert got == {1: (1, True), 2: (1, False), 3: (3, True)}
    assert content_sort.exact_duplicates(docs.where("doc_id > 3")).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("blocks", [spelling.SENT_BLOCKS, 7])
def test_near_words_match_comparing_all(spark, tmp_path, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "SENT_BLOCKS", blocks)
    draw = np.random.default_rng(3)
    words = sorted({"".join(draw.choice(list("abé日")) for _ in range(draw.integers(1, 6))) for _ in range(400)} | {"b" * 3000, "b" * 3001})
    table = write(spark, tmp_path, [(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    got = Counter(frozenset((r.a, r.b)) for r in spelling.near_words(table).collect())
    assert got == Counter(frozenset((a, b)) for i, a in enumerate(words) for b in words[:i] if near(a, b))


def test_spellings_follow_forms_to_the_root(spark, tmp_path):
    rows = [("garden", 100), ("gardon", 20), ("gardn", 6), ("gadn", 3), ("parden", 100), ("winter", 5), ("wintar", 4)]
    got = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling.group_spellings(write(spark, tmp_path, rows, "word string, n long")).collect()}
    assert got["gadn"] == ("gardn", "garden", 1, 6)
    assert got["gardn"] == ("garden", "garden", 3, 100)
    assert got["garden"] == (None, "garden", 3, None)
    assert got["wintar"] == (None, "wintar", 1, None)
    assert len(got) == len(rows)


def test_words_are_counted_in_whole_texts(spark, tmp_path):
    texts = ["Garden garden GARDEN, étude Étude", None, "", "garden " * 100_000, "tiny"]
    docs = write(spark, tmp_path, [(i, t, "x", 2) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    assert {tuple(r) for r in spelling.count_words(docs, 5, 1).collect()} == {("garden", 100_003), ("étude", 1), ("Étude", 1)}
    empty = spelling.count_words(docs.where("doc_id > 9"))
    assert empty.count() == 0 and spelling.group_spellings(empty).count() == 0


# Chat turns made up for the test.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 1, "user", "Two."), (2, 5, "assistant", "cut off"),
    (3, None, None, None), (3, 0, "tool", "Data."), (3, 1, "assistant", ""),
    (None, 0, "user", "Lost."), (4, 2, "assistant", "Answer only."),
]


def test_conversations_are_repaired(spark, tmp_path):
    table = write(spark, tmp_path, [(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, audit string, place int")
    reports = turns.report_faults(table)
    got = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[2] == (3, 0, 1, 1, 2, 6, "KIKDK")
    assert got[3][:4] == (0, 2, 0, 0)
    assert got[None] == (0, 0, 0, 0, 0, 2, "KI") and got[4] == (0, 0, 0, 0, 0, 2, "IK")
    repaired = defaultdict(list)
    for r in turns.repair_conversations(table, reports).orderBy("conv_id", "place").collect():
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired[1] == [t[2:] for t in TURNS[:3]]
    assert repaired[4] == [("user", ""), ("assistant", "Answer only.")] and repaired[None] == [("user", "Lost."), ("assistant", "")]
    for rows in repaired.values():
        roles = [role[0] for role, _ in rows]
        assert "".join(roles[roles[0] == "s":]) == "ua" * (len(rows) // 2)
    digests = {r.conv_id: r.repaired_sha256 for r in turns.digest_repairs(table, reports).collect()}
    assert digests == {i: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired[i]).encode()).hexdigest() for i in got}
    assert turns.report_faults(table.where("turn > 99")).count() == 0


def test_cheapest_edits_of_a_long_conversation():
    assert turns.cheapest_edits("ua" * 5000, ".t" * 5000) == (5000, "K" * 10_000)
    assert turns.cheapest_edits("", "") == (0, "")
    assert turns.cheapest_edits("uu", "..") == (2, "KR")
