"""Licence scan with a positional index of the rarest word of each notice's key phrase.

A notice is a sequence of words with a key phrase that must stand in full.  The index holds,
for every notice, the word of its key phrase that fewest texts of the corpus contain.  A text is
searched only for those: each occurrence proposes where the notice would start, and a proposal
counts once the key phrase is verified there.  As every key phrase holds its indexed word, none is
missed, whichever word the corpus makes the rarest.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from continuum.llm.scan import words_of

#: Room for word positions beside the notice number in one whole number, and for starts before the text.
_SPAN, _BEFORE = 1 << 40, 1 << 10


class Notice(NamedTuple):
    label: str
    text: str
    key: str


#: Phrases that name a licence by themselves.
PHRASES = [
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
]

#: Opening words of common licence notices, with the phrase that tells each apart.
NOTICES = [
    Notice("agpl", "licensed under the gnu affero general public license version", "gnu affero general public license"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file", "apache license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "in source and binary forms"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    Notice("lgpl", "licensed under the gnu lesser general public license version", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _key_start(notice: Notice) -> int:
    words, key = notice.text.split(), notice.key.split()
    return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


def _index(texts: DataFrame, notices: list[Notice]) -> tuple[Column, Column]:
    """The postings of the key phrases' rarest words, and those words; only counts of such words reach the driver."""
    vocabulary = sorted({w for n in notices for w in n.key.split()})
    counts = dict(texts.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word")).groupBy("word").count().collect())
    postings, rare = [], set()
    for number, notice in enumerate(notices):
        key = notice.key.split()
        word = min(key, key=lambda w: (counts.get(w, 0), w))
        rare.add(word)
        postings.append(F.struct(F.lit(word).alias("word"), F.lit(number * _SPAN + _BEFORE - _key_start(notice) - key.index(word)).alias("base")))
    return F.array(*postings), _strings(sorted(rare))


def _described(notice: Notice, is_phrase: bool) -> Column:
    return F.struct(F.lit(notice.label).alias("label"), F.lit(is_phrase).alias("is_phrase"), _strings(notice.text.split()).alias("words"),
                    F.lit(_key_start(notice) + 1).alias("key_start"), F.lit(len(notice.key.split())).alias("key_size"))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses`` to every row, copies and rows with a null text (read as empty) included.

    ``licenses`` holds one entry for each place where a phrase or notice is found: ``label``,
    ``is_phrase`` (the place holds one of the fixed phrases), ``start`` (its first word's
    position, below 0 when a notice is cut off at the start) and ``coverage`` (the share of the
    notice's words that stand there).  Columns of these names in the input are replaced.
    """
    notices = PHRASES + NOTICES
    texts = docs.drop("words").withColumn("words", words_of(text))
    postings, rare = _index(texts, notices)
    known = F.array(*[_described(n, i < len(PHRASES)) for i, n in enumerate(notices)])

    def starts(mark: Column) -> Column:
        return F.transform(F.filter(postings, lambda p: p["word"] == mark["word"]), lambda p: p["base"] + mark["at"])

    def verified(start: Column) -> Column:
        notice = F.get(known, F.floor(start / _SPAN).cast("int"))
        at = (start % _SPAN - _BEFORE).cast("int")
        stands = F.transform(notice["words"], lambda w, i: F.coalesce(F.get(F.col("words"), at + i) == w, F.lit(False)))
        return F.struct(
            notice["label"].alias("label"), notice["is_phrase"].alias("is_phrase"), at.alias("start"),
            (F.size(F.filter(stands, lambda x: x)) / F.size(stands)).alias("coverage"),
            F.forall(F.slice(stands, notice["key_start"], notice["key_size"]), lambda x: x).alias("key_stands"))

    marks = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda m: F.array_contains(rare, m["word"]))
    found = (texts.withColumn("n_words", F.size("words").cast("long"))
             .withColumn("licenses", F.when(F.arrays_overlap("words", rare), F.array_distinct(F.flatten(F.transform(marks, starts)))))
             .withColumn("licenses", F.filter(F.transform("licenses", verified), lambda p: p["key_stands"])))
    kept = F.transform("licenses", lambda p: F.struct(p["label"].alias("label"), p["is_phrase"].alias("is_phrase"),
                                                      p["start"].alias("start"), p["coverage"].alias("coverage")))
    return found.withColumn("licenses", F.coalesce(kept, F.array())).drop("words")
