"""Groups of words that differ by one letter, led by the most frequent spelling.

Words are kept in Bloom filters, one range of 64-bit blocks for each word length, small enough to
send to every task.  Tasks hash all words that are one edit away from theirs and look them up;
only the few that a filter knows are built and joined to the vocabulary, which removes the
filters' false alarms.  A vocabulary whose filters are too large to send is probed in parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from continuum.llm.scan import mix
from continuum.session import checkpoint_root, work_path

#: Words in UTF-8, lower-cased: runs of a-z and of the characters from U+00C0 to U+00FF.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")

#: Blocks of a filter that are sent to tasks at once: 32 MB.
SENT_BLOCKS = 1 << 22
#: Words for each block of 64 bits, and the bits that a word sets in its block.
WORDS_PER_BLOCK, BITS = 2, 5

_HELD_WORDS = 200_000
_BASE = 0x9E3779B97F4A7C15
_PROBES = 1 << 20


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in the texts of ``docs``; only A-Z are lower-cased, null texts hold none.

    Words shorter than ``min_length`` characters or rarer than ``min_count`` are left out.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(counts):
            words = [(w.decode(), n) for w, n in counts.items()]
            words = [(w, n) for w, n in words if len(w) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for texts in batches:
            for text in texts.column("text"):
                counts.update(LETTERS.findall((text.as_py() or "").encode().lower()))
                if len(counts) > _HELD_WORDS:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Filter(NamedTuple):
    """Where the blocks of each word length start, and the filled blocks from ``first`` on."""

    starts: dict[int, tuple[int, int]]
    first: int
    blocks: np.ndarray

    def holds(self, length: int, hashes: np.ndarray) -> np.ndarray:
        start, count = self.starts.get(length, (0, 0))
        if not count:
            return np.zeros(hashes.shape, bool)
        at, mask = _place(hashes, start, count)
        inside = (at >= self.first) & (at < self.first + len(self.blocks))
        return inside & ((self.blocks[np.where(inside, at - self.first, 0)] & mask) == mask)


def _place(hashes: np.ndarray, start: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the bits that it sets there."""
    hashes = mix(hashes)
    at = ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64) + start
    mask = np.zeros(hashes.shape, np.uint64)
    for bit in range(BITS):
        mask |= np.uint64(1) << ((hashes >> np.uint64(6 * bit)) & np.uint64(63))
    return at, mask


def _powers(length: int) -> np.ndarray:
    steps = np.full(length + 1, _BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _values(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _by_length(words: pa.Array) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Words of one length together with the code points of each, in parts of bounded size."""
    groups: dict[int, list[str]] = {}
    for word in words.to_pylist():
        groups.setdefault(len(word), []).append(word)
    for length, group in groups.items():
        size = max(1, _PROBES // length)
        for i in range(0, len(group), size):
            part = group[i:i + size]
            yield length, part, np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(len(part), length)


def _probe(found: Filter, alphabet: np.ndarray, length: int, codes: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Words (by row) whose edit at a position the filter knows, and the new code point; -1 for a deletion.

    Every pair of words is met once: from the longer one by a deletion, or from the one with
    the smaller letter by a replacement.
    """
    power, inverse = _powers(length), np.uint64(pow(_BASE, -1, 1 << 64))
    parts = _values(codes) * power[:length]
    sums = np.concatenate([np.zeros((len(codes), 1), np.uint64), np.cumsum(parts, axis=1, dtype=np.uint64)], axis=1)
    whole, letters = sums[:, -1], _values(alphabet)
    step = max(1, _PROBES // max(1, len(alphabet)))
    for i in range(length):
        shorter = sums[:, i] + (whole - sums[:, i + 1]) * inverse
        known = found.holds(length - 1, shorter)
        if i:  # deleting either of two equal neighbours gives the same word
            known &= codes[:, i] != codes[:, i - 1]
        if known.any():
            yield np.flatnonzero(known), i, np.full(int(known.sum()), -1)
        for first in range(0, len(codes), step):
            some = slice(first, first + step)
            replaced = (whole[some] - parts[some, i])[:, None] + letters * power[i]
            rows, new = np.nonzero(found.holds(length, replaced) & (alphabet > codes[some, i][:, None]))
            if len(rows):
                yield rows + first, i, alphabet[new].astype(np.int64)


def _fill(starts: dict[int, tuple[int, int]]):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, codes in _by_length(batch.column("word")):
                at, mask = _place((_values(codes) * _powers(length)[:length]).sum(axis=1, dtype=np.uint64), *starts[length])
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(mask.view(np.int64))], ["block", "mask"])
    return fill


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a, b, n_a, n_b`` of ``words (word, n)`` that differ by one inserted, deleted or replaced code point; each pair once.

    ``words`` has every word once, and is best a stored table, as it is read several times.
    """
    spark = words.sparkSession
    starts, total = {}, 0
    for length, count in sorted(map(tuple, words.groupBy(F.length("word")).count().collect())):
        starts[length] = (total, -(-count // WORDS_PER_BLOCK))
        total += starts[length][1]
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]), np.uint32)
    path = work_path(spark, "word-filters")
    words.select("word").mapInArrow(_fill(starts), "block long, mask long").groupBy("block").agg(F.bit_or("mask").alias("mask")).write.parquet(path)
    filled = spark.read.parquet(path)

    pairs = spark.createDataFrame([], "word string, n long, other string")
    for first in range(0, total, SENT_BLOCKS):
        size = min(SENT_BLOCKS, total - first)
        part, blocks = filled.where(F.col("block").between(first, first + size - 1)).toPandas(), np.zeros(size, np.uint64)
        blocks[part["block"].to_numpy() - first] = part["mask"].to_numpy().view(np.uint64)
        sent = spark.sparkContext.broadcast(blocks)
        lengths = [length for length, (start, count) in starts.items() if start < first + size and start + count > first]
        probed = words.where(F.length("word").between(min(lengths), max(lengths) + 1))
        pairs = pairs.unionByName(probed.mapInArrow(_candidates(starts, first, sent, alphabet), "word string, n long, other string"))
    known = words.select(F.col("word").alias("other"), F.col("n").alias("n_other"))
    return pairs.join(known, "other").select(F.col("word").alias("a"), F.col("other").alias("b"), F.col("n").alias("n_a"), F.col("n_other").alias("n_b"))


def _candidates(starts: dict[int, tuple[int, int]], first: int, sent, alphabet: np.ndarray):
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Filter(starts, first, sent.value)
        for batch in batches:
            times = dict(zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()))
            for length, words, codes in _by_length(batch.column("word")):
                for rows, i, new in _probe(found, alphabet, length, codes):
                    own = [words[r] for r in rows]
                    other = [w[:i] + (chr(c) if c >= 0 else "") + w[i + 1:] for w, c in zip(own, new.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, pa.string()), pa.array([times[w] for w in own], pa.int64()), pa.array(other, pa.string())], ["word", "n", "other"])
    return candidates


def group_spellings(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word of ``words (word, n)`` with its more frequent spelling.

    Returns ``word``, ``n``, ``n_near`` (words one edit away), ``form`` and ``form_n`` (the most
    frequent of them, ties to the first in code-point order, if it occurs at least ``ratio``
    times as often; else null) and ``root``, the last word when following forms from this one.
    """
    spark = words.sparkSession
    checkpoint_root(spark)
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b")))
    near = both.groupBy("a").agg(F.count("*").alias("n_near"), F.max("n_a").alias("own"), F.min(F.struct(-F.col("n_b"), F.col("b"))).alias("best"))
    is_form = -F.col("best.col1") >= ratio * F.col("own")
    near = near.select(F.col("a").alias("word"), "n_near", F.when(is_form, F.col("best.b")).alias("form"),
                       F.when(is_form, -F.col("best.col1")).alias("form_n")).checkpoint()

    # Forms grow in frequency, so chains are short; each round doubles the steps taken.
    roots = near.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if not moved.where("moved").limit(1).count():
            break
    return words.select("word", "n").join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
