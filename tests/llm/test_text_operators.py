"""Corpus operators on small made-up texts, against plain Python versions of what they return."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from continuum.llm import (
    curves,
    decontamination,
    grading,
    licenses,
    personal_data,
    pieces,
    pitman_yor,
    repeats,
    simhash,
    toxicity,
)
from continuum.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, block int, licenses string"
VOCABULARY = "river stone quiet lamp garden winter paper cloud silver bridge open seven light field".split()


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) + str(draw.randrange(30)) for _ in range(words))


#: Nulls, an empty text, a repeated row, equal texts, a long text, and one with characters of several bytes.
TEXTS = [(1, prose(1)), (2, prose(1)), (3, prose(3)), (3, prose(3)), (4, None), (5, ""), (None, prose(6)), (7, prose(7, 20_000)),
         (8, "ÉTÉ été\t日本 \U0001F600\n"), (9, prose(9) + " " + prose(3, 40)), (10, "one")]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Stored texts, with further columns named like those the operators use inside."""
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame([(i, t, "en", None, None, "x", 5, "y") for i, t in TEXTS], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where(F.lit(False))


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def test_language_model_scores(docs, empty):
    learn = F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))
    counts = Counter(t for i, text in TEXTS if i and i % 2 for t in [*tokens(text), None])
    total = sum(counts.values())
    rows = pitman_yor.score_texts(docs, learn).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = [*tokens(dict(TEXTS)[r.doc_id]), None]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert pitman_yor.score_texts(empty, learn).count() == 0


def test_tables_follow_the_seating_weights():
    """Three customers: one, two or three tables, with the odds of the process itself."""
    d, opening = 0.5, 0.8
    weights = np.array([(1 - d) * (2 - d) * opening, 3 * (1 - d) * opening ** 2, opening ** 3])
    drawn = pitman_yor.draw_tables(np.full(40_000, 3), np.full(40_000, opening), d, np.random.default_rng(0))
    assert np.bincount(drawn, minlength=4)[1:] / 40_000 == pytest.approx(weights / weights.sum(), abs=0.01)


def test_a_large_party_is_seated_as_a_whole():
    """The exact mean, followed customer by customer, and the drawn one."""
    size, discount, opening = 8192, 0.8, 200.0
    tables, chance = np.arange(size + 1), np.zeros(size + 1)
    chance[1] = 1.0
    for seated in range(1, size):
        chance = np.maximum(seated - discount * tables, 0) * chance + opening * np.concatenate(([0.0], chance[:-1]))
        chance /= chance.sum()
    drawn = pitman_yor.draw_tables(np.full(2000, size), np.full(2000, opening), discount, np.random.default_rng(0))
    assert drawn.mean() == pytest.approx(tables @ chance, rel=0.05)


def test_licenses(spark, docs, empty):
    texts = ["Released UNDER the MIT-License, under the mit license", "Apache License, Version 2.0", "the mit of by nc", None, "",
             "This work is licensed under the GNU General Public License, version 3"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    phrases = [[(p.label, p.start) for p in r.licenses if p.is_phrase] for r in found]
    assert [sorted(p) for p in phrases] == [[("mit", 1), ("mit", 5)], [("apache-2", 0)], [], [], [], []]
    assert {p.label for p in found[5].licenses} == {"gpl"} and [r.n_words for r in found][3:5] == [0, 0]
    assert licenses.scan_licenses(docs).count() == len(TEXTS) and licenses.scan_licenses(empty).count() == 0


def test_a_key_phrase_is_found_in_a_reworded_notice(spark):
    """Made-up rewordings that keep little more than the key phrase."""
    texts = ["Copying in source and binary forms is fine", "You are hereby granted, free of charge, a copy", "no notice"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[p.label for p in r.licenses] for r in found] == [["bsd"], ["mit"], []]


def test_benchmark_passages(spark, docs, empty):
    item = prose(50, 30).split()
    changed = [*item]
    changed[6] = changed[17] = "replaced"
    rows = [(1, prose(51) + " " + " ".join(item)), (2, " ".join(changed) + " " + prose(52)), (3, prose(53)), (4, None), (None, " ".join(item[:13]))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_overlaps(texts, benchmark, F.col("doc_id")).collect()
    assert {(r.key, r.item_id) for r in found} == {(1, 7), (2, 7), (None, 7)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(texts, benchmark).collect()) == [3, 4]
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(TEXTS)
    assert decontamination.find_overlaps(empty, benchmark.where("false"), F.col("doc_id")).count() == 0


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_long_texts_with_many_benchmark_hits(spark, monkeypatch, broadcast):
    """A text that repeats an item 500 times: with a copy of the text for each hit, it would take gigabytes."""
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", broadcast)
    item = prose(31, 40)
    texts = spark.createDataFrame([(1, " ".join([item] * 500)), (2, " ".join(item.split()[-14:])), (3, prose(32))], "doc_id long, text string")
    found = decontamination.find_overlaps(texts, spark.createDataFrame([(7, item)], "item_id long, text string"), F.col("doc_id")).collect()
    exact = sorted((r.key, r.start) for r in found if r.similarity == 1)
    assert exact == [*((1, 40 * k) for k in range(500)), (2, 0)]


def test_fingerprint_keys_are_not_broadcast(spark):
    """Every fingerprint has about fifteen keys, which size estimates don't see."""
    links = simhash.link_fingerprints(spark.range(2000).select(F.xxhash64("id").alias("print")))
    links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("paired", [0, 32])
def test_fingerprints_within_two_bits_are_connected(spark, monkeypatch, paired):
    """Both ways of linking, in pairs and over common values, give the groups of all pairs."""
    monkeypatch.setattr(simhash, "PAIRED", paired)
    draw, prints = random.Random(4), []
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(6):
            prints.append(value)
            for _ in range(draw.choice([1, 2, 2, 3])):
                value ^= 1 << draw.randrange(64)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    group = {p: p for p in prints}
    for _ in prints:
        before = dict(group)
        for a in prints:
            group[a] = min(group[b] for b in prints if bin((a ^ b) & (2 ** 64 - 1)).count("1") <= 2)
        if group == before:
            break
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == group


def test_near_duplicates(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter(
        {(1, 1): 1, (2, 1): 1, (3, 3): 2, (4, 4): 1, (5, 4): 1, (None, None): 1, (7, 7): 1, (8, 8): 1, (9, 9): 1, (10, 10): 1})
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 4, None, 7, 8, 9, 10])
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_dropping_copies_does_not_depend_on_how_files_are_split(spark, tmp_path):
    """The result is read under other split sizes than those under which the copies were found."""
    path = str(tmp_path / "docs")
    texts = [(i, prose(i // 2 if i < 20 else i)) for i in range(40)]
    spark.createDataFrame(texts, "doc_id long, text string").repartition(8).write.parquet(path)
    kept = simhash.drop_near_duplicates(spark.read.parquet(path))
    sizes = {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    before = {k: spark.conf.get(k, None) for k in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        found = sorted(r.doc_id for r in kept.collect())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert found == [*range(0, 20, 2), *range(20, 40)]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 8))
    vectors[5] = vectors[6] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist()), (None, [1.0] * 8), (900, None), (901, [0.0] * 8),
                                                               (902, [float("nan")] * 8), (903, [1.0] * 7 + [None]), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = curves.nearest_neighbors(table, F.col("vec_id") % 100 == 0, k=5).collect()
    for q in (0, 100, 200):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(300), distance)) if i != q][:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == best and [r.score for r in own] == pytest.approx(distance[best].tolist())
    assert curves.nearest_neighbors(table.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize(("rows", "grouped"), [(300_000, 0), (50_000, 17_000)])
def test_neighbours_get_near_places(rows, grouped):
    """Recall on a large table without any groups, and within a tight group."""
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((rows, 64))
    vectors[:grouped] = vectors[0] + vectors[:grouped] * 1e-3
    vectors -= vectors.mean(axis=0)
    queries, squares = np.arange(0, grouped or rows, (grouped or rows) // 50), (vectors ** 2).sum(axis=1)
    near = np.array([np.argpartition(np.where(np.arange(rows) == q, np.inf, squares - 2 * vectors @ vectors[q]), 10)[:10] for q in queries])

    def met(ordering: int) -> np.ndarray:
        block = np.empty(rows, np.int64)
        places = curves.ordered_places(vectors, ordering, float(vectors.std()))
        block[np.lexsort(places[::-1])] = np.arange(rows) // curves.block_size(rows)
        return np.abs(block[queries][:, None] - block[near]) <= 1

    with ThreadPoolExecutor(8) as threads:
        assert np.any(list(threads.map(met, range(curves.ORDERINGS))), axis=0).mean() > 0.93


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    places = curves.hilbert_places(cells, 3)
    path = cells[np.argsort(places)]
    assert sorted(places) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_pieces_round_trip(docs, empty, spark):
    vocabulary = pieces.read_vocabulary()
    odd = spark.createDataFrame([(20, " two  spaces "), (21, "a▁b ▁"), (22, "long" * 40), (23, "\n\t"), (24, "▁" * 60)], "doc_id long, text string")
    texts = docs.select("doc_id", "text").unionByName(odd)
    found = pieces.encode(texts, vocabulary).select("doc_id", "n_pieces", pieces.decode("ids", vocabulary).alias("text")).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text or "") for r in texts.collect())
    assert pieces.encode(empty, vocabulary).count() == 0


def test_encoding_a_block_holds_no_object_for_each_word():
    """Made-up words, all different, of which a dictionary would take many times the memory of the text."""
    vocabulary = pieces.read_vocabulary()
    words = ["".join(chr(97 + i // 26 ** k % 26) for k in range(8)) for i in range(300_000)]
    text = " ".join(words)
    docs = pa.table({"doc_id": [1], "text": pieces._packed(pa.array([text])), "block": pa.array([0], pa.int32())})
    splits = pa.table({"word": words, "ids": pa.array([[5, 6]] * len(words), pa.list_(pa.int32()))})
    tracemalloc.start()
    found = pieces._encoded(docs, splits, vocabulary, vocabulary.stretches)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["n_pieces"].to_pylist() == [600_000] and peak < 22 * len(text)


def test_best_split_of_a_word(spark):
    vocabulary = pieces.Vocabulary(["", "▁", "a", "b", "ab", "▁a", "bab", "▁ab"], [0.0, -1.0, -1.0, -1.0, -1.5, -1.2, -1.1, -3.0], {}, 0)
    found = pieces.encode(spark.createDataFrame([(1, "abab")], "doc_id long, text string"), vocabulary).first()
    assert np.frombuffer(found.ids, "<u2").tolist() == [5, 6]


def test_words_of_letters_and_signs_get_the_best_split_of_the_whole(spark):
    vocabulary = pieces.read_vocabulary()
    score = {p: s for p, s in zip(vocabulary.pieces, vocabulary.scores, strict=True) if p}

    def best(word: str) -> float:
        unit = pieces.SPACE + word
        ways = [0.0] + [-np.inf] * len(unit)
        for stop in range(1, len(unit) + 1):
            ways[stop] = max(ways[start] + score.get(unit[start:stop], -np.inf) for start in range(stop))
        return ways[-1]

    words = ["it's", "(ab)", "don't...", "x=1;\ny", "a1b2c3", "»été«,", "end.The", "--", "f(x)(y)"]
    found = pieces.encode(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string"), vocabulary).collect()
    for row in found:
        ids = np.frombuffer(row.ids, vocabulary.packing)
        if "\n" not in words[row.doc_id]:  # line breaks are spelled in bytes, which have no place in the lattice
            assert sum(vocabulary.scores[i] for i in ids) == pytest.approx(best(words[row.doc_id]))


def test_long_words_and_runs_of_spaces_get_the_best_split(spark):
    vocabulary = pieces.read_vocabulary()
    score = {p: s for p, s in zip(vocabulary.pieces, vocabulary.scores, strict=True) if p}
    texts = ["development" * 6, "if x:" + " " * 8 + "return" + " " * 3, "  two", "a" + " " * 40 + "(b)"]
    found = pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    for row in found:
        unit = pieces.SPACE + texts[row.doc_id].replace(" ", pieces.SPACE)
        ways = [0.0]
        for stop in range(1, len(unit) + 1):
            ways.append(max(ways[start] + score.get(unit[start:stop], -np.inf) for start in range(stop)))
        assert sum(vocabulary.scores[i] for i in np.frombuffer(row.ids, vocabulary.packing)) == pytest.approx(ways[-1])


def test_quality_grades(spark, docs, empty):
    """Made-up ratings: shouting is worst, numbered prose is middling, plain prose is best."""
    plain = lambda i: re.sub("[0-9]", "", prose(i))
    rows = [(i, [prose(i).upper() + "!!!", prose(i), plain(i)][i % 3]) for i in range(150)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(90)] + [(None, 1), (3, None)], "doc_id long, grade int")
    model = grading.train_grades(texts, ratings)
    assert (np.diff(model.thresholds) > 0).all()
    unseen = texts.where("doc_id >= 90").select("doc_id", grading.grade(model).alias("g")).collect()
    assert np.mean([round(r.g.expected) == r.doc_id % 3 for r in unseen]) > 0.9
    assert {r.doc_id % 3 for r in grading.drop_low_grades(texts, ratings).collect()} == {1, 2}
    assert docs.select(grading.grade(model)).count() == len(TEXTS)
    assert grading.drop_low_grades(empty, ratings.where("false")).count() == 0
    # A grade is a text's own, whatever texts stand before it.
    words = [w for i in range(60) for w in (prose(i, 5), "ab", "", "C3", "?")]
    one, other = ([spark.createDataFrame([(w,) for w in ws], "text string").coalesce(1).select("text", grading.grade(model)["expected"]).collect()]
                  for ws in (words, words[::-1]))
    assert {r[0]: round(r[1], 12) for r in one[0]} == {r[0]: round(r[1], 12) for r in other[0]}
    assert len({(r[0], round(r[1], 9)) for r in one[0]}) == len(set(words))


def test_repeated_passages(docs, empty):
    first, want = {}, Counter()
    for i, text in sorted(TEXTS, key=lambda x: (x[0] is None, x[0] or 0)):
        data, rank = (text or "").encode(), 1 << 62 if i is None else i
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], rank) < rank:
                gone[k:k + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        want[(i, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())] += 1
    assert Counter(map(tuple, repeats.drop_repeats(docs, digest=True).collect())) == want
    assert sum(n for _, _, n, _, _ in want) > 0
    assert repeats.drop_repeats(empty).count() == 0


def test_maximal_repeats_have_all_occurrences():
    words = [b"xxabcdefghi12", b"yyabcdefghi34", b"zzzbcdefghi12"]
    data = np.frombuffer(b"".join(words), np.uint8)
    repeat, segment, begin, size = repeats.maximal_repeats(data, np.array([0, 13, 26]), np.array([13, 13, 13]), 8)
    found = {}
    for r, s, b, n in zip(repeat, segment, begin, size, strict=True):
        found.setdefault(r, (words[s][b:b + n], set()))[1].add(int(s))
    assert sorted(found.values()) == [(b"abcdefghi", {0, 1}), (b"bcdefghi", {0, 1, 2}), (b"bcdefghi12", {0, 2})]


def test_toxicity(spark, docs, empty):
    """Made-up labels: texts with words that begin with 'grumb' count as toxic, also in forms not seen in training."""
    rows = [(i, prose(i) + (f" grumb{i} {prose(i + 1, 9)} grumb{i % 7}x" if i % 4 == 0 else ""), "en" if i % 3 else None) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    net, cuts = toxicity.train_toxicity(texts, labels)
    unseen = texts.where("doc_id >= 300").select("doc_id", toxicity.toxicity(net).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 4 == 0) for r in unseen]) > 0.9
    assert set(cuts) == {"", "en"}
    assert all(0 <= r.s <= 1 for r in docs.select(toxicity.toxicity(net).alias("s")).collect())
    assert toxicity.train_toxicity(empty, labels)[1] == {}


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    """Made-up labels: each toxic text holds one of 130 made-up words, of which a part of the texts teaches only some."""
    monkeypatch.setattr(toxicity, "TASK_TEXTS", 200, raising=False)
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 200, raising=False)
    made_up = ["".join(random.Random(k).choices("bcdfghjklmnpqrstvwxz", k=7)) for k in range(130)]
    rows = [(i, prose(i) + (" " + made_up[i // 2 % 130] if i % 2 == 0 else ""), "en") for i in range(1000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net, cuts = toxicity.train_toxicity(texts, spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(800)], "doc_id long, toxic int"))
    found = texts.where("doc_id >= 800").select("doc_id", toxicity.toxicity(net).alias("s")).collect()
    assert np.mean([(r.s >= cuts["en"]) == (r.doc_id % 2 == 0) for r in found]) > 0.97


def test_personal_data(spark, docs, empty):
    """Addresses, numbers and keys made up for the test."""
    text = "mail x.a@b.example.org, ip 10.0.0.256 10.0.0.7; card 4111 1111 1111 1111; +49 (30) 1234567 @ 4111111111111112"
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "x.a@b.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    rows = [(i, f"{prose(i)} token = \"{hashlib.sha1(str(i).encode()).hexdigest()}\" {text if i % 2 else ''}") for i in range(60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    spans = texts.select(personal_data.find_personal_data(texts).alias("s")).collect()
    assert all(any(x.kind == "secret" and not x.is_base for x in r.s) for r in spans)
    clean = personal_data.redact(texts).where("doc_id = 1").first().text
    assert clean.count("<") == 5 and "<email>" in clean and "4111 1111" not in clean
    assert personal_data.redact(docs).columns == docs.columns and personal_data.redact(empty).count() == 0


def test_phone_numbers_in_a_row_are_all_found(spark):
    """Numbers made up for the test."""
    text = "call 030 1234567 030 7654321"
    spans = {(text[a:b], before) for _, a, b, before in personal_data._candidates(text, [])}
    assert {("030 1234567", "call "), ("030 7654321", "call ")} <= spans
    draw = random.Random(1)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    rows = [(i, f"{prose(i)} call 555-{digits(3)}-{digits(4)}; page {digits(9)}") for i in range(200)]
    texts = spark.createDataFrame([*rows, (1000, "2024 555-123-4567 555-987-6543")], "doc_id long, text string")
    assert personal_data.redact(texts).where("doc_id = 1000").first().text.endswith("<phone> <phone>")


def test_votes_reveal_reliable_labelers():
    draw = np.random.default_rng(0)
    truth = draw.random(4000) < 0.3
    votes = np.stack([np.where(draw.random(4000) < right, truth, ~truth).astype(int) for right in (0.95, 0.85, 0.75, 0.7)], axis=1)
    patterns, index, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance = personal_data.estimate_reliability(patterns, counts.astype(float))[index.ravel()]
    assert ((chance > 0.5) == truth).mean() > 0.93


def test_encoding_gives_free_memory_back():
    """Made-up words; processes that wait for their next task should not hold what the last one needed."""
    def resident() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    texts = [" ".join(f"w{i:x}" for i in range(k, k + 1000)) for k in range(10 ** 9, 10 ** 9 + 1_500_000, 1000)]
    docs = pa.table({"block": pa.array([0] * len(texts), pa.int32()), "text": pieces._packed(pa.array(texts))})
    words = pieces._words(docs, r"(?s:.+)")
    held = resident()
    pa.default_memory_pool().release_unused()
    assert len(words) == 1_500_000 and held - resident() < 16 << 20
