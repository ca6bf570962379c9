"""SentencePiece encoding and decoding as a relational lattice.

Every distinct word of the corpus is split once: its substrings up to the longest piece are
joined to the piece table, the matches form a lattice, and a fold over the word's positions
keeps the best-scoring way to reach each.  Where no piece joins letters to other signs, no way
through the lattice does either, so that letters and other signs are split as words of their
own, of which there are far fewer.  The texts stay in blocks; each block fetches the pieces of
its own words.  Very long words, and words after several spaces, which pieces may join, are rarely
met twice; each block finds their best way through the same lattice itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from continuum.llm.scan import groups_for, in_blocks, text_bytes

#: Stands for a space in pieces.
SPACE = "▁"
#: The longest stretch of a word whose lattice is laid out as rows.
STRETCH = 48
#: Bytes of text whose texts are encoded together, and whose distinct words are split together.
BLOCK_BYTES, LATTICE_BYTES = 32 << 20, 2 << 20
#: Bytes of text whose words a task looks at together.
RUN_BYTES = 1 << 20


class Vocabulary(NamedTuple):
    """The pieces of a model file, by id; byte pieces spell characters that no piece has."""

    pieces: list[str]
    scores: list[float]
    byte_ids: dict[int, int]
    unknown: int

    def table(self, spark: SparkSession) -> DataFrame:
        spelled = set(self.byte_ids.values())
        rows = [(p, i, s) for i, (p, s) in enumerate(zip(self.pieces, self.scores, strict=True)) if p and i not in spelled]
        return spark.createDataFrame(rows, "piece string, id int, score double")

    @property
    def packing(self) -> str:
        """The little-endian number type of packed ids."""
        return "<u2" if len(self.pieces) <= 1 << 16 else "<u4"

    @property
    def stretches(self) -> str:
        """A pattern of the stretches of a word that are split on their own."""
        spelled = set(self.byte_ids.values())
        joint = regex.compile(r"[\p{L}\p{M}][^\p{L}\p{M}]|[^\p{L}\p{M}][\p{L}\p{M}]")
        if any(joint.search(p.removeprefix(SPACE)) for i, p in enumerate(self.pieces) if i not in spelled):
            return r"(?s:.+)"
        return r"[\p{L}\p{M}]+|[^\p{L}\p{M}]+"

    @property
    def unknown_cost(self) -> float:
        """The cost of a character without a piece, above that of any piece."""
        return 1 - 2 * min(self.scores)

    def spell(self, character: int) -> list[int]:
        return [self.byte_ids.get(b, self.unknown) for b in chr(character).encode()]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model; by default ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    usable = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
    byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
    return Vocabulary([model.id_to_piece(i) if u else "" for i, u in zip(ids, usable, strict=True)], [model.get_score(i) for i in ids], byte_ids, model.unk_id())


def split_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The ``ids`` of every distinct word's best split, with a space sign before the word.

    Takes ``block`` and ``word``, dealt out by word.  A word that begins with a space goes on
    with an earlier one and gets no space sign.  The best split has the highest sum of piece
    scores.  Characters without a piece have their code point, negated, as id.  A space sign that
    stands in the word itself never matches a piece, so that it is not read as a space.
    """
    pieces = vocabulary.table(words.sparkSession)
    longest = max(map(len, vocabulary.pieces))
    goes_on = F.startswith("word", F.lit(" "))
    unit = F.when(goes_on, F.substr("word", F.lit(2))).otherwise(F.concat(F.lit(SPACE), "word"))
    # Counting blocks keeps this side's columns equal to the other's, so that both read one shuffle.
    distinct = words.groupBy("word").agg(F.count("block").alias("blocks")).where("blocks > 0")
    places = (distinct.select("word", unit.alias("unit"), goes_on.alias("goes_on"))
              .select("*", F.explode(F.sequence(F.lit(1), F.char_length("unit"))).alias("start")))
    parts = (places.select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.char_length("unit") + 1 - F.col("start")))).alias("size"))
             .select("word", "goes_on", "start", "size", F.substr("unit", F.col("start"), F.col("size")).alias("piece")))
    inner = F.when((F.col("start") == 1) & ~F.col("goes_on"), F.substr("piece", F.lit(2))).otherwise(F.col("piece"))
    known = F.col("id").isNotNull() & ~F.contains(inner, F.lit(SPACE))
    # The piece table has as many rows as the model file has pieces, so it goes to every task.
    edges = (parts.join(F.broadcast(pieces), "piece", "left").where((F.col("size") == 1) | known)
             .select("word", (F.col("start") + F.col("size") - 1).alias("stop"), F.struct(
                (F.col("start") - 1).alias("start"), F.when(known, F.col("id")).otherwise(-F.ascii("piece")).alias("id"),
                F.when(known, -F.col("score")).otherwise(F.lit(vocabulary.unknown_cost)).alias("cost")).alias("edge")))
    lattice = (edges.groupBy("word", "stop").agg(F.collect_list("edge").alias("edges"))
               .groupBy("word").agg(F.sort_array(F.collect_list(F.struct("stop", "edges"))).alias("stops")))
    start = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("start"), F.lit(0).alias("id")))

    def step(best: Column, stop: Column) -> Column:
        return F.concat(best, F.array(F.array_min(F.transform(stop["edges"], lambda e: F.struct(
            (F.get(best, e["start"])["cost"] + e["cost"]).alias("cost"), e["start"].alias("start"), e["id"].alias("id"))))))

    def back(path: Column, stop: Column) -> Column:
        way = F.get(F.col("best"), stop)
        return F.when(path["at"] == stop, F.struct(way["start"].alias("at"), F.concat(F.array(way["id"]), path["ids"]).alias("ids"))).otherwise(path)

    end = F.struct(F.size("stops").alias("at"), F.array().cast("array<int>").alias("ids"))
    return (lattice.select("word", "stops", F.aggregate("stops", start, step).alias("best"))
            .select("word", F.aggregate(F.sequence(F.size("stops"), F.lit(1), F.lit(-1)), end, back)["ids"].alias("ids")))


def _packed(texts: pa.Array) -> pa.Array:
    """Compressed texts: they are most of what the blocks write to disk."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([None if x is None else pack(x.encode()) for x in texts.to_pylist()], pa.binary())


def _give_back() -> None:
    """Return Arrow's free memory to the system: Spark keeps Python processes, and what they hold, for later tasks."""
    pa.default_memory_pool().release_unused()


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all members of ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _units(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with all spaces before it, and the number of words before each text and in all.

    One more space stands before every text that is not empty.
    """
    data = np.frombuffer(b"".join(b" " + t for t in texts if t), np.uint8)
    bounds = np.cumsum([0, *(len(t) + 1 if t else 0 for t in texts)])
    first = data == ord(" ")
    first[1:] &= ~first[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(first)
    units = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    return units, np.searchsorted(starts, bounds)


def _runs(docs: pa.Table) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The words of a block's texts, about a megabyte of text at a time; null reads as empty."""
    unpack = zstandard.ZstdDecompressor().decompress
    run, size = [], 0
    for packed in docs["text"]:
        run.append(unpack(packed.as_py()) if packed.is_valid else b"")
        size += len(run[-1])
        if size >= RUN_BYTES:
            yield _units(run)
            run, size = [], 0
    if run:
        yield _units(run)


def _stretches(unit: str, pattern: regex.Pattern) -> list[str]:
    """The stretches of a word: the first without its space, or with all if there are several, the others after one space."""
    word = unit.lstrip(" ")
    first, *others = pattern.findall(word) or [""]
    spaces = len(unit) - len(word)
    return [" " * spaces + first if spaces > 1 else first, *(" " + x for x in others)]


def _cut(words: pa.Array, pattern: regex.Pattern) -> tuple[pa.Array, np.ndarray]:
    """The stretches of words that are all letters or all ASCII, and the number that each word has."""
    joint = np.array([b > 127 or bool(pattern.fullmatch("a" + chr(b))) for b in range(256)])
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(words) + 1]
    data = np.frombuffer(data, np.uint8)[:offsets[-1]]
    kind, begins = joint[data], np.zeros(len(data), bool)
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins | (kind != np.roll(kind, 1)))
    parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    later = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), parts, pa.scalar(" ", pa.large_string()))
    return pc.if_else(pa.array(begins[starts]), parts, later), np.diff(np.searchsorted(starts, offsets))


def _all_stretches(units: pa.Array, pattern: regex.Pattern) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The stretches of distinct words, the number that each word has, and where they stand, word by word."""
    words = pc.utf8_slice_codeunits(units, 1)
    signs = pc.and_(pc.string_is_ascii(words), pc.and_(pc.greater(pc.binary_length(words), 0), pc.invert(pc.starts_with(words, " "))))
    plain = pc.or_(pc.utf8_is_alpha(words), signs)
    others = [_stretches(x, pattern) for x in units.filter(pc.invert(plain)).to_pylist()]
    plain_words, plain = words.filter(plain), plain.to_numpy(zero_copy_only=False)
    count = np.empty(len(units), np.int64)
    parts = pa.array([], pa.large_string())
    if len(plain_words):
        parts, count[plain] = _cut(plain_words, pattern)
    count[~plain] = [len(x) for x in others]
    first = np.cumsum(count) - count
    place = np.empty(count.sum(), np.int64)
    place[_spans(first[plain], count[plain])] = np.arange(len(parts))
    place[_spans(first[~plain], count[~plain])] = np.arange(len(parts), len(place))
    return pa.concat_arrays([parts, pa.array([x for own in others for x in own], pa.large_string())]), count, place


def _words(docs: pa.Table, stretches: str) -> pa.Table:
    """The distinct stretches of a block whose lattices are laid out as rows."""
    found, pattern = pa.array([], pa.large_string()), regex.compile(stretches)
    for units, _ in _runs(docs):
        found = pc.unique(pa.concat_arrays([found, _all_stretches(pc.unique(units), pattern)[0]]))
    found = found.filter(pc.and_(pc.less_equal(pc.utf8_length(found), STRETCH), pc.invert(pc.starts_with(found, "  "))))
    found = found.take(pc.array_sort_indices(found)).cast(pa.string())
    _give_back()
    return pa.table({"block": pa.array(np.full(len(found), docs["block"][0].as_py(), np.int32)), "word": found})


class _Splits:
    """Packed ids of a block's stretches."""

    def __init__(self, words: pa.Table, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._words = words["word"].combine_chunks().cast(pa.large_string())
        lists = words["ids"].combine_chunks()
        ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy().astype(np.int64)
        self._starts, self._sizes = bounds[:-1].copy(), np.diff(bounds)
        unknown = np.unique(np.searchsorted(bounds, np.flatnonzero(ids < 0), "right") - 1)
        spelled = [[part for i in ids[bounds[at]:bounds[at + 1]].tolist() for part in ([i] if i >= 0 else vocabulary.spell(-i))] for at in unknown]
        self._sizes[unknown] = [len(x) for x in spelled]
        self._starts[unknown] = len(ids) + np.cumsum(self._sizes[unknown]) - self._sizes[unknown]
        self._ids = np.concatenate([ids, np.array([i for x in spelled for i in x], np.int64)]).astype(vocabulary.packing)
        spelled = set(vocabulary.byte_ids.values())
        self._pieces = {p.replace(SPACE, " "): (-s, i) for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores, strict=True))
                        if p and i not in spelled}
        self._longest = max(map(len, vocabulary.pieces))

    def find(self, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where in them those of each stretch start and how many they are."""
        at = pc.index_in(stretches, value_set=self._words)
        missing = at.is_null().to_numpy(zero_copy_only=False)
        at = at.fill_null(0).to_numpy()
        if not missing.any():
            return self._ids, self._starts[at], self._sizes[at]
        own = [self._split(x) for x in stretches.filter(pa.array(missing)).to_pylist()]
        starts, sizes = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        starts[~missing], sizes[~missing] = self._starts[at[~missing]], self._sizes[at[~missing]]
        sizes[missing] = [len(x) for x in own]
        starts[missing] = len(self._ids) + np.cumsum(sizes[missing]) - sizes[missing]
        return np.concatenate([self._ids, *own]), starts, sizes

    def _split(self, stretch: str) -> np.ndarray:
        """The best split of a stretch without rows, chosen as ``split_words`` does."""
        if len(stretch) <= STRETCH and not stretch.startswith("  "):
            raise KeyError(f"the word {stretch!r} was not split")
        if not stretch.startswith("  "):
            stretch = stretch[1:] if stretch.startswith(" ") else " " + stretch
        best, unknown = [(0.0, 0, 0)], self._vocabulary.unknown_cost
        for stop in range(1, len(stretch) + 1):
            ways = [(best[start][0] + piece[0], start, piece[1]) for start in range(max(0, stop - self._longest), stop)
                    if (piece := self._pieces.get(stretch[start:stop]))]
            if stretch[stop - 1] not in self._pieces:
                ways.append((best[stop - 1][0] + unknown, stop - 1, -1))
            best.append(min(ways))
        parts, stop = [], len(stretch)
        while stop:
            _, start, piece = best[stop]
            parts.append([piece] if piece >= 0 else self._vocabulary.spell(ord(stretch[start])))
            stop = start
        return np.array([i for part in reversed(parts) for i in part], self._vocabulary.packing)


def _encoded(docs: pa.Table, words: pa.Table, vocabulary: Vocabulary, stretches: str) -> pa.Table:
    """Encode a block's texts with the splits of its words."""
    splits, pattern = _Splits(words, vocabulary), regex.compile(stretches)
    out, counts = [], [np.zeros(0, np.int64)]
    for units, bounds in _runs(docs):
        units = units.dictionary_encode()
        parts, count, place = _all_stretches(units.dictionary, pattern)
        ids, starts, sizes = splits.find(parts)
        starts, sizes = starts[place], sizes[place]
        ids = ids[_spans(starts, sizes)]  # those of each distinct word, in order
        ends = np.cumsum(sizes)[np.cumsum(count) - 1]
        sizes = np.diff(ends, prepend=0)
        at = units.indices.to_numpy()
        packed = ids[_spans((ends - sizes)[at], sizes[at])]
        stops = np.concatenate(([0], np.cumsum(sizes[at])))[bounds]
        counts.append(np.diff(stops))
        out.append(pa.Array.from_buffers(pa.binary(), len(stops) - 1, [None, pa.py_buffer((stops * packed.itemsize).astype(np.int32)), pa.py_buffer(packed)]))
    del splits
    _give_back()
    return pa.table({"doc_id": docs["doc_id"], "n_pieces": np.concatenate(counts), "ids": pa.chunked_array(out, pa.binary())})


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every ``text`` into the ids of its pieces.

    Returns one row per input row: ``doc_id``, ``n_pieces`` and ``ids``, packed as
    little-endian numbers of 16 bits, or 32 for more than 65,536 pieces.  Every word starts with a space sign; ``decode`` gives the text back
    exactly.  Null and empty texts have no pieces.
    """
    size, stretches = text_bytes(docs), vocabulary.stretches
    blocks = in_blocks(docs.select("doc_id", F.arrow_udf(_packed, "binary")("text").alias("text")), groups_for(size, BLOCK_BYTES))
    words = blocks.groupBy("block").applyInArrow(lambda texts: _words(texts, stretches), "block int, word string")
    # One shuffle serves both the words and their splits.  Its parts are small enough for their
    # lattices to be grouped in memory.
    words = words.repartition(groups_for(size, LATTICE_BYTES), "word")
    splits = words.join(split_words(words, vocabulary), "word").select("block", "word", "ids")
    return blocks.groupBy("block").cogroup(splits.groupBy("block")).applyInArrow(
        lambda texts, own: _encoded(texts, own, vocabulary, stretches), "doc_id long, n_pieces long, ids binary")


def decode(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """The text that a column of packed ids stands for; null for null."""
    spelled = {i: bytes([b]) for b, i in vocabulary.byte_ids.items()}
    table = [spelled.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(vocabulary.pieces)]

    @F.arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        return pa.array([None if x is None else b"".join(map(table.__getitem__, np.frombuffer(x, vocabulary.packing).tolist()))[1:].decode()
                         for x in packed.to_pylist()], pa.string())

    return decoded(ids)
