"""Toxicity of texts by a small convolutional network, trained in Spark tasks on all labelled texts.

A word's vector is the sum of two hashed embeddings, of the word and of its first letters, so
that unseen forms of a word are recognised.  Filters of several widths slide over the words;
each passes on its strongest response, so a single passage can mark a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from continuum.llm.scan import LOWER, groups_for, mix, range_hashes, text_runs, word_bounds
from continuum.session import checkpoint_root

#: Labelled texts that a task trains on by itself between rounds, and the number of rounds.
TASK_TEXTS, ROUNDS = 12_000, 4
#: Times that training looks at a text, all texts together, at least; few texts are gone over more often.
LEAST_VISITS = 128_000
#: Parts of one that changes are rounded to, and bins of the scores that thresholds are set on.
UNIT, BINS = 1 << 24, 10_000
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 17, 8, 6, (1, 2, 3)
PREFIX = 4

_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_STARTS = np.cumsum([0, *WIDTHS])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two embedding numbers for every word, and the number of words of each text, one at least."""
    data = LOWER[data]
    starts, ends, count = word_bounds(data, offsets, _SEPARATORS)
    whole, begin = range_hashes(data, starts, ends), range_hashes(data, starts, np.minimum(ends, starts + PREFIX))
    pairs = np.stack([whole >> np.uint64(47), mix(begin) >> np.uint64(47)], axis=1).astype(np.int32)
    return np.insert(pairs, np.cumsum(count)[count == 0], 0, axis=0), np.maximum(count, 1)


class Network(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: float

    def respond(self, words: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter's strongest response in each text, and the word where it starts."""
        first = np.cumsum(count) - count
        vectors = self.embedding[words[:, 0]] + self.embedding[words[:, 1]]
        left = np.repeat(first + count, count) - np.arange(len(words))
        best, places = [], []
        for width, start in zip(WIDTHS, _STARTS, strict=False):
            response = vectors @ self.filters[start]
            for step in range(1, width):
                response[:-step] += np.where(left[:-step, None] > step, vectors[step:] @ self.filters[start + step], 0.0)
            top = np.maximum.reduceat(response, first, axis=0)
            best.append(top)
            places.append(np.maximum.reduceat(np.where(response == np.repeat(top, count, axis=0), np.arange(len(words))[:, None], -1), first, axis=0))
        return np.concatenate(best, axis=1), np.concatenate(places, axis=1)

    def score(self, responses: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.maximum(responses, 0) @ self.output + self.bias, -30, 30)))


def _start_network(bad: np.ndarray, good: np.ndarray, toxic: int, clean: int) -> Network:
    """An untrained network whose embeddings say how much more often toxic texts hold a word."""
    draw = np.random.default_rng(0)
    odds = np.log((bad + 2) / (good + 2)) - np.log((toxic + 2) / (clean + 2)) * (bad + good > 0)
    embedding = draw.normal(0, 0.05, (BUCKETS, SIZE))
    embedding[:, 0] = np.where(bad + good > 0, odds, 0.0) / 4
    filters = draw.normal(0, 0.1, (int(_STARTS[-1]), SIZE, FILTERS))
    filters[:, 0] += 0.5
    return Network(embedding, filters, np.full(FILTERS * len(WIDTHS), 0.3), -1.0)


def _train(net: Network, words: np.ndarray, count: np.ndarray, toxic: np.ndarray, rates: list[float], batch: int = 64) -> Network:
    """Go over texts given as word pairs once for each learning rate."""
    draw = np.random.default_rng(len(count))
    ends = np.cumsum(count)
    embedding, filters, output, bias = net.embedding.copy(), net.filters.copy(), net.output, net.bias
    for rate in rates:
        for texts in np.array_split(draw.permutation(len(count)), max(1, len(count) // batch)):
            net = Network(embedding, filters, output, bias)
            own = np.concatenate([np.arange(ends[t] - count[t], ends[t]) for t in texts])
            some, sizes = words[own], count[texts]
            responses, places = net.respond(some, sizes)
            error = (net.score(responses) - toxic[texts]) / len(texts)
            back = error[:, None] * output * (responses > 0)
            output = output - rate * (np.maximum(responses, 0).T @ error + 1e-4 * output)
            bias -= rate * error.sum()
            limit = np.cumsum(sizes)[:, None]
            for number, (width, start) in enumerate(zip(WIDTHS, _STARTS, strict=False)):
                part = slice(number * FILTERS, (number + 1) * FILTERS)
                for step in range(width):
                    at = places[:, part] + step
                    pull = np.where(at < limit, back[:, part], 0.0)
                    pair = some[np.minimum(at, len(some) - 1)]
                    vectors = embedding[pair[..., 0]] + embedding[pair[..., 1]]
                    change = pull[..., None] * filters[start + step].T[None]
                    filters[start + step] -= rate * np.einsum("tf,tfs->sf", pull, vectors)
                    for side in (0, 1):
                        np.add.at(embedding, pair[..., side], -rate * change)
    return Network(embedding, filters, output, float(bias))


def _flat(net: Network) -> np.ndarray:
    """All numbers of a network in rows of ``SIZE``, the embeddings first."""
    rest = np.concatenate([net.filters.ravel(), net.output, [net.bias]])
    return np.concatenate([net.embedding, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])


def _unflat(rows: np.ndarray) -> Network:
    rest, shape = rows[BUCKETS:].ravel(), (int(_STARTS[-1]), SIZE, FILTERS)
    filters, output = np.split(rest, [int(np.prod(shape))])
    size = FILTERS * len(WIDTHS)
    return Network(rows[:BUCKETS], filters.reshape(shape), output[:size], float(output[size]))


def _squeezed(texts: pa.Array) -> pa.Array:
    """Compressed texts, which travel to their labels; null reads as empty."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack((x or "").encode()) for x in texts.to_pylist()], pa.binary())


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of compressed texts, compressed themselves."""
    pack, unpack = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for first, data, offsets in text_runs(pa.array([unpack(x).decode() for x in batch.column("text").to_pylist()], pa.large_string())):
            words, count = _words(data, offsets)
            parts = np.split(words, np.cumsum(count)[:-1])
            own = batch.slice(first, len(count))
            yield pa.RecordBatch.from_arrays([own.column("toxic"), own.column("lang"), own.column("aside"),
                                              pa.array([pack(p.T.tobytes()) for p in parts], pa.binary())], ["toxic", "lang", "aside", "words"])


def _unpacked(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The word pairs of each text, their number, and the labels."""
    unpack = zstandard.ZstdDecompressor().decompress
    words = [np.frombuffer(unpack(x), np.int32).reshape(2, -1).T for x in batch.column("words").to_pylist()]
    return words, np.array([len(w) for w in words], np.int64), batch.column("toxic").to_numpy()


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each word."""
    bad, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for words, toxic in zip(*_unpacked(batch)[::2], strict=True):
            (bad if toxic else good)[np.unique(words)] += 1
    at = np.flatnonzero(bad + good)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bad[at]), pa.array(good[at])], ["word", "bad", "good"])


def _trained(texts: DataFrame, net: Network, rates: list[float]) -> Network:
    """Train a network on every partition of ``texts`` by itself and take their mean change.

    Each number changes by the mean over the partitions that changed it, weighted by their texts.
    Changes are added up as whole numbers, so that their order does not matter.
    """
    base = texts.sparkSession.sparkContext.broadcast(net)
    names = [f"c{i}" for i in range(SIZE)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unpacked(batch) for batch in batches if len(batch)]
        if parts:
            count = np.concatenate([c for _, c, _ in parts])
            own = _train(base.value, np.concatenate([w for words, _, _ in parts for w in words]), count, np.concatenate([t for _, _, t in parts]), rates)
            change = np.rint((_flat(own) - _flat(base.value)) * len(count) * UNIT).astype(np.int64)
            at = np.flatnonzero(change.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.full(len(at), len(count))), *map(pa.array, change[at].T.copy())], ["row", "texts", *names])

    changes = texts.mapInArrow(learn, ", ".join(f"{n} long" for n in ["row", "texts", *names])).groupBy("row").agg(*[F.sum(n).alias(n) for n in ["texts", *names]]).toPandas()
    rows = _flat(net)
    rows[changes["row"].to_numpy()] += changes[names].to_numpy() / UNIT / changes[["texts"]].to_numpy()
    base.destroy()
    return _unflat(rows)


def _best_threshold(bins: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> float:
    """The score from which calling a text toxic agrees best with the labels (highest F1), midway to the next lower score.

    Takes the number of texts, and of toxic ones, for each bin of scores that has any.
    """
    order = np.argsort(-bins)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + max(toxic.sum(), 1))
    at = int(np.argmax(f1))
    lower = bins[order[at + 1]] if at + 1 < len(order) else bins[order[at]] - 1
    return float((bins[order[at]] + lower + 1) / 2 / BINS)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[Network, dict[str, float]]:
    """Learn from all texts that ``labels (doc_id, toxic)`` names.

    The texts are dealt out by id; tasks train on their own texts and go on from their mean after
    each round.  Returns the network and a threshold for each language of ``docs.lang``, set on the fifth of
    the texts that the network did not learn from.  Languages without toxic texts there have none.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("long").alias("toxic"))
    tasks = groups_for(labels.count(), TASK_TEXTS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"), F.arrow_udf(_squeezed, "binary")("text").alias("text"))
    rows = (texts.repartition(tasks, "doc_id").join(labels.repartition(tasks, "doc_id"), "doc_id").sortWithinPartitions("doc_id", "toxic", "text")
            .select("toxic", "lang", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4).alias("aside"), "text")
            .mapInArrow(_packed, "toxic long, lang string, aside boolean, words binary").checkpoint())
    learned = rows.where(~F.col("aside")).select("toxic", "words")
    sizes = learned.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not sizes[0]:
        return Network(np.zeros((BUCKETS, SIZE)), np.zeros((int(_STARTS[-1]), SIZE, FILTERS)), np.zeros(FILTERS * len(WIDTHS)), -1.0), {}
    held = learned.mapInArrow(_held, "word long, bad long, good long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    bad, good = (np.bincount(held["word"], held[side], BUCKETS) for side in ("bad", "good"))
    net = _start_network(bad, good, sizes[1], sizes[0] - sizes[1])
    passes = max(ROUNDS, -(-LEAST_VISITS // sizes[0]))
    rates = [0.2 * (1 - i / passes) for i in range(passes)]
    for some in np.array_split(rates, 1 if tasks == 1 else ROUNDS):
        net = _trained(learned, net, some.tolist())
    net = Network(net.embedding.astype(np.float32), net.filters.astype(np.float32), net.output, net.bias)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [net.score(net.respond(w, np.array([len(w)]))[0])[0] for w in _unpacked(batch)[0]]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array((np.array(scores) * BINS).astype(np.int64)), batch.column("toxic")], ["lang", "bin", "toxic"])

    scored = (rows.where("aside").select("toxic", "lang", "words").mapInArrow(binned, "lang string, bin long, toxic long")
              .groupBy("lang", "bin").agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).toPandas())
    return net, {lang: _best_threshold(*(own[c].to_numpy() for c in ("bin", "texts", "toxic"))) for lang, own in scored.groupby("lang") if own["toxic"].any()}


def toxicity(net: Network) -> Column:
    """The probability that ``text`` is toxic; a null text is scored like an empty one."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for first, data, offsets in text_runs(texts):
            out[first:first + len(offsets) - 1] = net.score(net.respond(*_words(data, offsets))[0])
        return pa.array(out)

    return scored("text")
