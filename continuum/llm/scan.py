"""Text columns as flat byte arrays inside Arrow tasks.

Tasks that look at every word of a corpus spend their time on the words, so they work on
whole runs of texts at once: one byte array, the offsets of its texts, and NumPy
operations over all positions together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_BYTES = 1 << 20

#: Bytes that separate words: the ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every byte, with A-Z mapped to a-z; bytes of other characters stay.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

#: What separates words in SQL expressions over lower-cased text: every ASCII character but digits and a-z.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP_CHARACTERS = "".join(chr(c) for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122))

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def words_of(text: str) -> Column:
    """The lower-cased words of a text column; a null text has none."""
    # Splitting at gaps is five times as fast as extracting words, but needs the ends trimmed.
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_GAP_CHARACTERS))
    return F.when(trimmed != "", F.split(trimmed, WORD_GAP)).otherwise(F.array().cast("array<string>"))


def text_runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts of about ``limit`` bytes; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words of each text."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    gap = np.concatenate(([True], separators[data], [True]))
    solid = ~gap[1:-1]
    starts = np.flatnonzero(solid & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid & (gap[2:] | edge[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = [np.full(size, m % (1 << 64), np.uint64) for m in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))]
    for step in steps:
        step[0] = 1
    return np.cumprod(steps[0], dtype=np.uint64), np.cumprod(steps[1], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes byte ranges ``(starts, ends)`` to 64 bits; equal contents have equal hashes wherever they stand."""
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hasher(data)(starts, ends)


def range_hashes_in_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``range_hashes`` of ranges in order of their starts, with working arrays for a run of ``data`` at a time."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        base = int(starts[first])
        last = int(np.searchsorted(starts, base + RUN_BYTES, "right"))
        part = slice(first, last)
        out[part] = range_hashes(data[base:int(ends[part].max())], starts[part] - base, ends[part] - base)
        first = last
    return out


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Total bytes of a text column, from which jobs derive how many groups to form."""
    return docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0


def groups_for(total_bytes: int, bytes_per_group: int) -> int:
    return max(1, -(-total_bytes // bytes_per_group))


def in_blocks(docs: DataFrame, count: int) -> DataFrame:
    """Deal ``(doc_id, text)`` into blocks that keep their rows however often the plan reads them.

    Jobs that come back to the texts with what other tasks found reuse this one shuffle.
    """
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", block.alias("block")).repartition(count, "block")
