"""Text quality by ordinal regression on graded ratings.

A text has one quality value: the sum of weights of its hashed features.  Ordered thresholds
cut this line into grades, so all grades share the weights.  Features are shares: of each run
of four character classes among the text's bytes, and of each hashed word among its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from continuum.llm.scan import LOWER, range_hashes, text_runs, word_bounds

#: Rated texts from which the model learns at most, drawn by a hash of their ids.
TRAINING_TEXTS = 4000
#: Features of character classes, and of words; the first word feature is the share of repeated words.
SHAPES, WORDS = 8 ** 4, 2048

_CLASSES = np.full(256, 7, np.uint16)
for _number, _members in enumerate([b" ", b"\t\n\r", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)), bytes(range(128, 256)), b".,;:'\"?!-()"]):
    _CLASSES[list(_members)] = _number


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature numbers, their texts, and the weight of one occurrence in each text."""
    sizes, rows = np.diff(offsets), np.arange(len(offsets) - 1)
    classes = _CLASSES[data]
    shape = classes.copy()
    for back in range(1, 4):
        before = np.zeros_like(classes)
        before[back:] = classes[:-back]
        for place in range(back):  # nothing stands before a text's first bytes
            at = offsets[:-1] + place
            before[at[at < len(data)]] = 0
        shape += before << (3 * back)
    yield shape, np.repeat(rows, sizes), 1 / np.maximum(sizes, 1)
    data = LOWER[data]
    starts, ends, count = word_bounds(data, offsets)
    words = range_hashes(data, starts, ends)
    row = np.repeat(rows, count)
    again = np.concatenate(([False], (words[1:] == words[:-1]) & (row[1:] == row[:-1])))[:len(words)]
    yield np.where(again, SHAPES, SHAPES + 1 + (words % np.uint64(WORDS - 1)).astype(np.int64)), row, 1 / np.maximum(count, 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_runs(batch.column("text")):
            texts = [([], []) for _ in offsets[1:]]
            for feature, row, weight in _features(data, offsets):
                keys, counts = np.unique(row.astype(np.int64) * (SHAPES + WORDS) + feature, return_counts=True)
                for r, part in enumerate(np.split(np.arange(len(keys)), np.searchsorted(keys // (SHAPES + WORDS), np.arange(1, len(texts))))):
                    texts[r][0].append(keys[part] % (SHAPES + WORDS))
                    texts[r][1].append(counts[part] * weight[r])
            yield pa.RecordBatch.from_arrays([
                batch.column("grade")[first:first + len(texts)],
                pa.array([np.concatenate(f).astype(np.int32).tobytes() for f, _ in texts], pa.binary()),
                pa.array([np.concatenate(s).astype(np.float32).tobytes() for _, s in texts], pa.binary())], ["grade", "features", "shares"])


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, values: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade above the lowest."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - values[:, None], -500, 500)))


def fit_grades(rows: np.ndarray, features: np.ndarray, shares: np.ndarray, grades: np.ndarray, steps: int = 250) -> GradeModel:
    """Fit weights and ordered thresholds by likelihood; the thresholds' gaps stay positive."""
    size, levels = SHAPES + WORDS, int(grades.max(initial=1))
    scale = np.sqrt(np.bincount(features, shares ** 2, size) / max(len(grades), 1)) + 1e-3
    shares = shares / scale[features]
    values = np.concatenate([np.zeros(size), [0.0], np.zeros(levels - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, gaps = values[:size], np.exp(values[size + 1:])
        thresholds = values[size] + np.concatenate(([0.0], np.cumsum(gaps)))
        line = np.bincount(rows, weights[features] * shares, len(grades))
        above = 1 / (1 + np.exp(np.clip(thresholds - line[:, None], -500, 500)))
        edges = np.concatenate([np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))], axis=1)
        at = np.arange(len(grades))
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-9)
        slope = np.concatenate([np.zeros((len(grades), 1)), above * (1 - above), np.zeros((len(grades), 1))], axis=1)
        pull = np.zeros_like(slope)
        pull[at, grades] += slope[at, grades] / chance
        pull[at, grades + 1] -= slope[at, grades + 1] / chance
        by_line, by_threshold = -pull.sum(axis=1), pull[:, 1:-1].sum(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(features, by_line[rows] * shares, size), later[:1], later[1:] * gaps]) / max(len(grades), 1)
        gradient[:size] += 1e-3 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values = values - 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return GradeModel(values[:size] / scale, values[size] + np.concatenate(([0.0], np.cumsum(np.exp(values[size + 1:])))))


def train_grades(docs: DataFrame, ratings: DataFrame) -> GradeModel:
    """Learn from ``ratings (doc_id, grade)``, whole grades from 0, of at most ``TRAINING_TEXTS`` texts."""
    drawn = (ratings.where(F.col("grade") >= 0).select("doc_id", F.col("grade").cast("int").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(TRAINING_TEXTS))
    rated = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("grade", "text")
    found = rated.mapInArrow(_counted, "grade int, features binary, shares binary").toPandas()
    features = [np.frombuffer(x, np.int32) for x in found["features"]]
    return fit_grades(np.repeat(np.arange(len(found)), [len(x) for x in features]), np.concatenate([*features, np.zeros(0, np.int32)]),
                      np.frombuffer(b"".join(found["shares"]), np.float32).astype(np.float64), found["grade"].to_numpy(np.int64))


def grade(model: GradeModel) -> Column:
    """A column with the ``expected`` grade of ``text`` and ``tails``, the probability of reaching each grade above 0.

    A null text is graded like an empty one.
    """
    @F.arrow_udf("struct<expected:double,tails:array<double>>")
    def graded(texts: pa.Array) -> pa.Array:
        values = np.zeros(len(texts))
        for first, data, offsets in text_runs(texts):
            for feature, row, weight in _features(data, offsets):
                values[first:first + len(offsets) - 1] += np.bincount(row, model.weights[feature], len(offsets) - 1) * weight
        tails = model.tails(values)
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))], ["expected", "tails"])

    return graded("text")


def drop_low_grades(docs: DataFrame, ratings: DataFrame, grade_wanted: int = 1, chance: float = 0.5) -> DataFrame:
    """Keep the rows whose text reaches the wanted grade with at least the given probability."""
    return docs.where(F.get(grade(train_grades(docs, ratings))["tails"], F.lit(grade_wanted - 1)) >= chance)
