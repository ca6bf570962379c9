"""Benchmark decontamination with spaced seeds.

A seed hashes five words of a stretch of eight and ignores the others, so a passage still
meets its benchmark item when single words were replaced.  Texts and items are joined on
seed hashes; around every hit, the words of both are compared place by place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from continuum.llm.scan import words_of

#: Which words of a stretch count, for each seed.
MASKS = [(0, 1, 2, 3, 4), (0, 1, 3, 5, 7), (0, 2, 3, 6, 7)]
#: Words compared around a hit, and the share of them that must be equal.
WINDOW, SIMILARITY = 13, 0.8
#: Words of the longest seed, and how far before a hit's place a window around it can begin.
REACH = max(mask[-1] for mask in MASKS) + 1
BEFORE = WINDOW - min(mask[-1] for mask in MASKS) - 1
#: Seeds of benchmark items up to which they are sent to every task; more are joined by shuffle.
BROADCAST_SEEDS = 2_000_000


def _seeds(words: str, at: str) -> Column:
    """For the stretch that starts at a position, one hash for each mask that fits."""
    def seed(number: int, mask: tuple[int, ...]) -> Column:
        hashed = F.xxhash64(F.lit(number), *[F.get(F.col(words), F.col(at) + k) for k in mask])
        return F.when(F.col(at) + mask[-1] < F.size(words), hashed)
    return F.array(*[seed(number, mask) for number, mask in enumerate(MASKS)])


def _around(words: str, at: str) -> Column:
    """The words that a hit's windows can reach: ``BEFORE`` before its place, ``WINDOW`` from there on.

    Places before the first word hold nulls, so that the hit always stands at the same index.  Hits carry
    these words in place of their whole text, of which a long one would be copied for each of its hits.
    """
    missing = F.greatest(F.lit(0), F.lit(BEFORE) - F.col(at))
    return F.concat(F.array_repeat(F.lit(None).cast("string"), missing),
                    F.slice(words, F.greatest(F.lit(1), F.col(at) - BEFORE + 1), F.lit(BEFORE + WINDOW) - missing))


def _equal_words(first: Column) -> Column:
    """How many words of the window that starts at an index of the item's words around a hit are equal in the text."""
    equal = [F.coalesce(F.get(F.col("item_near"), first + k) == F.get(F.col("near"), first + k), F.lit(False)).cast("int")
             for k in range(WINDOW)]
    return reduce(Column.__add__, equal)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, key: Column) -> DataFrame:
    """Find benchmark passages of at least ``WINDOW`` words in ``docs.text``, single words replaced or not.

    Returns ``key`` (an expression over the texts' columns, such as their id) with ``item_id``,
    ``start`` (the text's word where the first compared window begins) and ``similarity`` (the
    highest share of equal words in a window): one row for each item and alignment of a text.  Of an item of fewer than
    ``WINDOW`` words, the same share must stand in the text.  Items of fewer than five words,
    null texts and null items match nothing; repeated rows of one key count once.
    """
    items = benchmark.select("item_id", words_of("text").alias("item_words"))
    seeds = (items.select("*", F.posexplode_outer("item_words").alias("item_at", "word"))
             .select("item_id", "item_at", F.size("item_words").alias("item_size"), _around("item_words", "item_at").alias("item_near"),
                     F.explode(_seeds("item_words", "item_at")).alias("seed"))
             .where(F.col("seed").isNotNull()))
    places = (docs.select(key.alias("key"), words_of("text").alias("words"))
              .select("*", F.posexplode_outer("words").alias("at", "word")))
    if seeds.count() <= BROADCAST_SEEDS:
        hits = (places.select("key", "words", "at", F.explode(_seeds("words", "at")).alias("seed"))
                .where(F.col("seed").isNotNull()).join(F.broadcast(seeds), "seed").withColumn("near", _around("words", "at")))
    else:
        hits = (places.select("key", "at", _around("words", "at").alias("near"), F.explode(_seeds("words", "at")).alias("seed"))
                .where(F.col("seed").isNotNull()).join(seeds, "seed"))
    size = F.least(F.lit(WINDOW), F.col("item_size"))
    last = F.least(F.col("item_at"), F.col("item_size") - size)
    first = F.least(last, F.greatest(F.lit(0), F.col("item_at") + REACH - size))
    hits = hits.select("key", "item_id", "item_at", "at", "item_near", "near", (F.col("at") - F.col("item_at")).alias("shift"),
                       size.alias("size"), first.alias("first"), last.alias("last"))
    windows = F.transform(F.sequence("first", "last"), lambda i: F.struct(
        (_equal_words(i - F.col("item_at") + BEFORE) / F.col("size")).alias("similarity"), (i + F.col("shift")).alias("start")))
    # Alignments are judged after they are grouped: as a filter before, the comparison would be
    # part of the join, and every word of every text would take a copy of its text there.
    return (hits.select("key", "item_id", "shift", F.array_max(windows).alias("best"))
            .groupBy("key", "item_id", "shift").agg(F.min("best.start").alias("start"), F.max("best.similarity").alias("similarity"))
            .where(F.col("similarity") >= SIMILARITY)
            .select("key", "item_id", "start", "similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the rows whose text holds no benchmark passage; rows with a null text stay."""
    found = find_overlaps(docs, benchmark, F.md5("text")).select(F.col("key").alias("_found")).distinct()
    return docs.join(found, F.md5(docs["text"]) == found["_found"], "left_anti")
