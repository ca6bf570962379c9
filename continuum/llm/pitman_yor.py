"""Hierarchical Pitman-Yor language model, learned and applied over a whole corpus.

Every previous word leads to a restaurant whose customers are the words that follow it.
Customers sit at tables; each table is one customer of the parent restaurant, which all
contexts share and which itself falls back to a uniform distribution.  Gibbs sweeps draw
the seating, and a text's score averages the predictive probabilities of several sweeps.

Work is dealt by word: a task holds all contexts of its words, so that it can seat both the
context restaurants and the parent.  What crosses tasks is small and bounded: customers and
tables per context (contexts are hashed to ``CONTEXTS`` restaurants) and the counts of words
so frequent that their contexts are dealt over all tasks.  Texts travel as packed arrays of
word-pair keys, one set per task and chunk of documents, never as one row per word.  A task
answers each set with one probability per distinct pair, and the chunk's texts add them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from continuum.llm.scan import LOWER, groups_for, mix, range_hashes, text_bytes, text_runs, word_bounds

#: Restaurants to which previous words are hashed.
CONTEXTS = 1 << 16
#: Customers of one dish up to which all ways to seat them are weighed.
PARTY = 256
#: Growth of a larger party, in logarithms, by which its table count is carried on at a time.
GROWTH = 0.1
#: A word that occurs more than once in so many bytes is dealt over all tasks by context; there are at most as many.
FREQUENT_BYTES = 8192
#: Strength of each restaurant's pull towards its parent.
STRENGTH = 1.0
CHUNK_TOKENS, CHUNK_ROWS = 2_000_000, 60_000
GROUP_BYTES = 8 << 20
#: Steps per power of ten in which answers travel.
LOG_STEPS = 2048

_END = np.uint64(0x5851F42D4C957F2D)
_LOW = np.uint64(CONTEXTS - 1)
_NO_ID = -(1 << 63)


class Totals(NamedTuple):
    """What tasks know of the whole corpus; sizes are bounded by CONTEXTS and FREQUENT_BYTES."""

    tokens: int
    words: int
    discount: float
    parent_customers: float
    parent_tables: float
    context_customers: np.ndarray
    context_tables: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray
    frequent_customers: np.ndarray


@lru_cache(maxsize=4)
def _log_seatings(discount: float) -> np.ndarray:
    """Log weight of all ways to seat c customers at t tables, at [c, t]."""
    table = np.full((PARTY + 1, PARTY + 2), -np.inf)
    table[1, 1] = 0.0
    tables = np.arange(1, PARTY + 1)
    for seated in range(1, PARTY):
        stay = np.log(np.maximum(seated - tables * discount, 1e-300)) + table[seated, 1:-1]
        table[seated + 1, 1:-1] = np.where(tables <= seated + 1, np.logaddexp(table[seated, :-2], stay), -np.inf)
    return table


def _grown(customers: np.ndarray, opening: np.ndarray, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of the number of tables of parties over ``PARTY``.

    Both are exact at ``PARTY`` customers.  From there they follow how each further customer
    changes them, with the third moment of a binomial count beyond the first table.
    """
    tables, weights = np.arange(1, PARTY + 1), _log_seatings(round(discount, 3))[PARTY, 1:PARTY + 1]
    odds = weights + np.log(opening)[:, None] * tables
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    odds /= odds.sum(axis=1, keepdims=True)
    mean = odds @ tables
    state = np.stack([mean, (odds * (tables - mean[:, None]) ** 2).sum(axis=1)])

    def change(log_size: np.ndarray, state: np.ndarray) -> np.ndarray:
        size, (mean, variance) = np.exp(log_size), state
        third = variance * (2 * variance / np.maximum(mean - 1, 1e-12) - 1)
        rate = size / (opening + size - discount * mean)
        return np.stack([rate * (opening - discount * variance), rate * (opening - discount * third)
                         - rate * (opening - discount * variance) ** 2 / (opening + size - discount * mean)])

    at, end = np.full(len(customers), np.log(PARTY)), np.log(customers)
    for _ in range(int(np.ceil((end.max() - at[0]) / GROWTH))):
        step = np.minimum(GROWTH, end - at)
        a = change(at, state)
        b = change(at + step / 2, state + a * step / 2)
        c = change(at + step / 2, state + b * step / 2)
        d = change(at + step, state + c * step)
        state, at = state + (a + 2 * b + 2 * c + d) * step / 6, at + step
    return state[0], state[1]


def _draw_large(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw the tables of parties over ``PARTY`` from a binomial count with the whole party's mean and variance."""
    mean, variance = _grown(customers.astype(float), opening, discount)
    further = np.maximum(mean - 1, 0.0)
    share = np.clip(1 - variance / np.maximum(further, 1e-12), 1e-6, 1.0)
    chances = np.maximum(np.ceil(further / share), 1)
    return np.minimum(1 + rng.binomial(chances.astype(np.int64), np.minimum(further / chances, 1.0)), customers)


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables of each dish, given its customers and its weight of opening one."""
    weights, log_opening = _log_seatings(round(discount, 3)), np.log(opening)
    tables = np.minimum(customers, 1).astype(np.int64)
    large = np.flatnonzero(customers > PARTY)
    for first in range(0, len(large), 1 << 12):
        party = large[first:first + (1 << 12)]
        tables[party] = _draw_large(customers[party], opening[party], discount, rng)
    size = np.where(customers > PARTY, 0, customers).astype(np.uint16)
    order = np.argsort(size, kind="stable")
    bounds = np.searchsorted(size[order], np.arange(PARTY + 2))
    for c in range(2, PARTY + 1):
        for first in range(bounds[c], bounds[c + 1], max(1, (1 << 19) // c)):
            party = order[first:min(first + max(1, (1 << 19) // c), bounds[c + 1])]
            odds = weights[c, 1:c + 1] + log_opening[party, None] * np.arange(1, c + 1)
            odds = np.cumsum(np.exp(odds - odds.max(axis=1, keepdims=True)), axis=1)
            tables[party] = 1 + (odds < rng.random((len(party), 1)) * odds[:, -1:]).sum(axis=1)
    return tables


class _Seating:
    """The restaurants of one task's words: one entry per (word, context) pair."""

    def __init__(self, counts: np.ndarray, context: np.ndarray, word: np.ndarray, words: int, totals: Totals,
                 shared: np.ndarray | None = None) -> None:
        self.counts, self.context, self.word, self.totals, self.shared = counts, context, word, totals, shared
        self.seated = np.flatnonzero(counts)
        self.tables = (counts > 0).astype(np.int64)
        self.rng = np.random.default_rng(len(counts))
        self.uniform = 1.0 / (totals.words + 1)
        self.customers, self.parent_tables = np.zeros(words), np.zeros(words)
        self._seat_parent()

    def _seat_parent(self) -> None:
        known, t = self.shared, self.totals
        customers = np.bincount(self.word, self.tables, len(self.customers))
        self.customers = customers if known is None else np.where(known >= 0, known, customers)
        opening = (STRENGTH + t.discount * t.parent_tables) * self.uniform
        self.parent_tables = draw_tables(self.customers.astype(np.int64), np.full(len(customers), opening), t.discount, self.rng)

    def parent(self) -> np.ndarray:
        t = self.totals
        pull = (STRENGTH + t.discount * t.parent_tables) * self.uniform
        return (self.customers - t.discount * self.parent_tables + pull) / (STRENGTH + t.parent_customers)

    def sweep(self) -> None:
        s, t = self.seated, self.totals
        opening = (STRENGTH + t.discount * t.context_tables[self.context[s]]) * self.parent()[self.word[s]]
        self.tables[s] = draw_tables(self.counts[s], opening, t.discount, self.rng)
        self._seat_parent()

    def predict(self) -> np.ndarray:
        t = self.totals
        pull = (STRENGTH + t.discount * t.context_tables[self.context]) * self.parent()[self.word]
        return (self.counts - t.discount * self.tables + pull) / (STRENGTH + t.context_customers[self.context])


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of (word, previous word) for all words and text ends, and the number of keys of each text."""
    data = LOWER[data]
    starts, ends, per_text = word_bounds(data, offsets)
    sizes = per_text + 1
    last = np.cumsum(sizes) - 1
    words = np.full(int(sizes.sum()), _END)
    inner = np.ones(len(words), bool)
    inner[last] = False
    words[inner] = range_hashes(data, starts, ends)
    before = np.concatenate(([_END], words[:-1]))
    return (words & ~_LOW) | (before & _LOW), sizes


def _deal(keys: np.ndarray, groups: int, frequent: np.ndarray) -> np.ndarray:
    spread = np.where(np.isin(keys & ~_LOW, frequent), mix(keys), keys) if len(frequent) else keys
    return ((spread >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)


def _pack_counts(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Count the pairs of a chunk of texts and deal them out by word."""

    def packed(parts):
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        group = _deal(keys, groups, np.zeros(0, np.uint64))
        bounds = np.searchsorted(group, np.arange(groups + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(bounds))
        cut = lambda a, pack: pa.array([pack(a[bounds[g]:bounds[g + 1]]) for g in used], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), cut(keys, _planes), cut(counts.astype(np.uint32), np.ndarray.tobytes)], ["group", "keys", "counts"])

    parts, size = [], 0
    for batch in batches:
        for _, data, offsets in text_runs(batch.column("text")):
            parts.append(_pairs(data, offsets)[0])
            size += len(parts[-1])
            if size >= CHUNK_TOKENS:
                yield packed(parts)
                parts, size = [], 0
    if parts:
        yield packed(parts)


def _planes(keys: np.ndarray) -> bytes:
    """Sorted keys with all first bytes first, then all second ones: equal bytes stand together and compress."""
    return keys.view(np.uint8).reshape(-1, 8).T.tobytes()


def _keys(column: pd.Series) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for x in column])


def _whole(column: pd.Series, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of sorted pair keys: the distinct words, each pair's word number, and its context."""
    words = keys & ~_LOW
    new = np.concatenate(([True], words[1:] != words[:-1]))
    return words[new], np.cumsum(new) - 1, (keys & _LOW).astype(np.int64)


def _discount(once: float, twice: float) -> float:
    """The share of each table that its dish gives up, from the pairs seen once and twice."""
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def _learn_group(rows: pd.DataFrame, groups: int, sweeps: int, often: float) -> pd.DataFrame:
    """Seat one task's words and report customers and tables per context, and totals."""
    keys, inverse = np.unique(_keys(rows["keys"]), return_inverse=True)
    counts = np.bincount(inverse, _whole(rows["counts"], np.uint32), len(keys)).astype(np.int64)
    words, word, context = _numbered(keys)
    here = np.bincount(context, minlength=CONTEXTS)
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    guess = Totals(int(counts.sum()) * groups, len(words) * groups, _discount(once, twice), len(keys) * groups, len(words) * groups,
                   None, here * float(groups), None, None, None)
    seating = _Seating(counts, context, word, len(words), guess)
    for _ in range(sweeps):
        seating.sweep()
    by_word = np.bincount(word, counts, len(words))
    frequent = np.flatnonzero(by_word > often)
    used = np.flatnonzero(here)
    total = {"tokens": counts.sum(), "words": len(words), "once": once, "twice": twice, "tables": seating.parent_tables.sum()}
    return pd.DataFrame({
        "kind": ["context"] * len(used) + ["word"] * len(frequent) + list(total),
        "key": np.concatenate([used, words[frequent].view(np.int64), np.zeros(len(total), np.int64)]),
        "customers": np.concatenate([np.bincount(context, counts, CONTEXTS)[used], by_word[frequent], list(total.values())]),
        "tables": np.concatenate([np.bincount(context, seating.tables, CONTEXTS)[used], seating.customers[frequent], np.zeros(len(total))]),
    })


def learn_totals(docs: DataFrame, groups: int, often: float, sweeps: int = 3) -> Totals:
    """Seat all pairs of the given texts and gather the totals that every task needs."""
    packed = docs.select("text").mapInArrow(partial(_pack_counts, groups=groups), "group int, keys binary, counts binary")
    learned = packed.groupBy("group").applyInPandas(
        lambda rows: _learn_group(rows, groups, sweeps, often), "kind string, key long, customers double, tables double")
    rows = learned.groupBy("kind", "key").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).toPandas()
    context, word = rows[rows["kind"] == "context"], rows[rows["kind"] == "word"]
    one = rows.drop([*context.index, *word.index]).set_index("kind")["customers"].to_dict()
    customers, tables = np.zeros(CONTEXTS), np.zeros(CONTEXTS)
    customers[context["key"]], tables[context["key"]] = context["customers"], context["tables"]
    word = word.assign(key=word["key"].to_numpy(np.int64).view(np.uint64)).sort_values("key")
    return Totals(int(one.get("tokens", 0)), int(one.get("words", 0)), _discount(one.get("once", 0), one.get("twice", 0)),
                  tables.sum(), one.get("tables", 0.0), customers, tables,
                  word["key"].to_numpy(np.uint64), word["customers"].to_numpy(float), word["tables"].to_numpy(float))


PACKED = "group int, chunk long, keys binary, counts binary, uses binary, rows binary, times binary, ids binary, sizes binary"
ANSWERED = "chunk long, group int, logs binary, runs binary, seen binary, uses binary, rows binary, times binary, ids binary, sizes binary"


def _pack_texts(batches: Iterator[pa.RecordBatch], groups: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Deal the distinct pairs of a chunk of texts out by word, with the texts that hold them."""
    number = TaskContext.get().partitionId() << 32

    def packed(parts):
        keys, sizes, ids, learned = (np.concatenate(x) for x in zip(*parts, strict=True))
        rows = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
        order = np.argsort(keys, kind="stable")
        keys, rows = keys[order], rows[order]
        first = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))))
        times = np.diff(np.append(first, len(keys))).astype(np.uint32)
        keys, rows = keys[first], rows[first]
        group = _deal(keys, groups, frequent).astype(np.uint32)
        if len(frequent):
            order = np.argsort(group, kind="stable")
            keys, rows, times, group = keys[order], rows[order], times[order], group[order]
        bounds = np.searchsorted(group, np.arange(groups + 1, dtype=np.uint32))
        for g in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[g], bounds[g + 1])
            new = np.flatnonzero(np.concatenate(([True], keys[part][1:] != keys[part][:-1])))
            uses = np.diff(np.append(new, bounds[g + 1] - bounds[g])).astype(np.uint16)
            counts = np.add.reduceat(times[part] * learned[rows[part]], new).astype(np.uint32)
            whole = ids is not None
            yield {"group": int(g), "chunk": number, "keys": _planes(keys[part][new]), "counts": counts.tobytes(), "uses": uses.tobytes(),
                   "rows": rows[part].tobytes(), "times": times[part].tobytes(),
                   "ids": ids.tobytes() if whole else None, "sizes": sizes.astype(np.int64).tobytes() if whole else None}
            ids = None

    def flushed(parts):
        return pa.RecordBatch.from_pylist(list(packed(parts)), schema=pa.schema(
            [("group", pa.int32()), ("chunk", pa.int64()),
             *((name, pa.binary()) for name in ("keys", "counts", "uses", "rows", "times", "ids", "sizes"))]))

    parts, size, texts = [], 0, 0
    for batch in batches:
        ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        learned = batch.column("learned").fill_null(False).to_numpy(zero_copy_only=False)
        for row, data, offsets in text_runs(batch.column("text")):
            keys, sizes = _pairs(data, offsets)
            if parts and (size + len(keys) > CHUNK_TOKENS or texts + len(sizes) > CHUNK_ROWS):
                yield flushed(parts)
                parts, size, texts, number = [], 0, 0, number + 1
            parts.append((keys, sizes, ids[row:row + len(sizes)], learned[row:row + len(sizes)]))
            size, texts = size + len(keys), texts + len(sizes)
    if parts:
        yield flushed(parts)


def _answer_group(rows: pd.DataFrame, totals, sweeps: int, burn_in: int) -> pd.DataFrame:
    """Learn the seating of one task's words and answer every chunk with the probabilities of its pairs.

    An answer holds one probability for each distinct pair of a chunk, so answers grow with the texts
    and not with the number of tasks that a text's words are dealt to.
    """
    t: Totals = totals.value
    sizes = rows["keys"].map(len).to_numpy() // 8
    keys, pair = np.unique(_keys(rows["keys"]), return_inverse=True)
    counts = np.bincount(pair, _whole(rows["counts"], np.uint32), len(keys)).astype(np.int64)
    words, word, context = _numbered(keys)
    by_word, shared = np.bincount(word, counts, len(words)), np.full(len(words), -1.0)
    if len(t.frequent):
        at = np.minimum(np.searchsorted(t.frequent, words), len(t.frequent) - 1)
        known = t.frequent[at] == words
        by_word[known], shared[known] = t.frequent_counts[at[known]], t.frequent_customers[at[known]]
    seating, chance = _Seating(counts, context, word, len(words), t, shared), np.zeros(len(keys))
    for k in range(burn_in + sweeps):
        seating.sweep()
        if k >= burn_in:
            chance += seating.predict() / sweeps
    logs, bounds = np.rint(-np.log10(chance) * LOG_STEPS).clip(0, 65535).astype(np.uint16), np.cumsum(sizes)
    answers = []
    for last, size in zip(bounds, sizes, strict=True):
        asked = pair[last - size:last]
        own = word[asked]
        new = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        answers.append((logs[asked].tobytes(), np.diff(np.append(new, size)).astype(np.uint32).tobytes(), by_word[own[new]].astype(np.int64).tobytes()))
    kept = rows[["chunk", "group", "uses", "rows", "times", "ids", "sizes"]].reset_index(drop=True)
    return pd.concat([kept, pd.DataFrame(answers, columns=["logs", "runs", "seen"])], axis=1)


def _score_chunk(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the answers for the texts of one chunk."""
    rows = rows.sort_values("group")
    head = rows[rows["ids"].notna()].iloc[0]
    ids, sizes = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["sizes"], np.int64)
    uses, text, times = _whole(rows["uses"], np.uint16), _whole(rows["rows"], np.uint16), _whole(rows["times"], np.uint32)
    seen = np.repeat(_whole(rows["seen"], np.int64), _whole(rows["runs"], np.uint32))
    add = lambda values: np.bincount(text, times * np.repeat(values, uses), len(ids))
    return pd.DataFrame({"doc_id": ids, "n_tokens": sizes, "n_known": add(seen > 0).astype(np.int64), "base": add(np.log10(seen + 1.0)),
                         "score": -add(_whole(rows["logs"], np.uint16) / LOG_STEPS)})


def score_texts(docs: DataFrame, learn: Column, sweeps: int = 4, burn_in: int = 2) -> DataFrame:
    """Learn from the rows for which ``learn`` holds and score every text.

    Takes ``doc_id`` (whole numbers) and ``text``; other columns are ignored.  Words are split
    at ASCII white space with A-Z lower-cased, and every text ends with one end token, so an
    empty or null text has one token.  Returns one row per input row, repeated rows and null
    ids included: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word counts), ``score``
    (log10 probability under the model) and ``perplexity`` per token.  With nothing to learn
    from, every token has probability one under both.  Probabilities of single tokens are rounded
    to 1/``LOG_STEPS`` of a power of ten.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learned"))
    size = text_bytes(docs)
    groups = groups_for(size, GROUP_BYTES)
    totals = learn_totals(docs.where("learned"), groups, size / FREQUENT_BYTES)
    known = spark.sparkContext.broadcast(totals)
    packed = docs.mapInArrow(partial(_pack_texts, groups=groups, frequent=totals.frequent), PACKED)
    answered = packed.groupBy("group").applyInPandas(lambda rows: _answer_group(rows, known, sweeps, burn_in), ANSWERED)
    scored = answered.groupBy("chunk").applyInPandas(_score_chunk, "doc_id long, n_tokens long, n_known long, base double, score double")
    return scored.select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(totals.tokens + totals.words + 1)))).alias("base_score"), "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
