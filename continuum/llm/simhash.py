"""SimHash near-duplicates with Golay-code keys.

The 64 bits of a fingerprint form three segments of at most 23 bits.  If two fingerprints
differ in two bits at most, some segment is equal and the one after it differs in one bit at
most.  The binary Golay code maps every 23-bit word to a codeword within three bits, so the
codewords of a segment and of its one-bit neighbours (one or six in all) include the
codeword of any segment one bit away.  Joining on an equal segment and such a codeword finds
all links; the differing bits are then counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from continuum.llm.components import connected_components
from continuum.session import checkpoint_root, work_path

SEGMENTS = [(0, 23), (23, 23), (46, 18)]
#: Fingerprints that share a key up to which they are compared in pairs.
PAIRED = 32
MAX_DISTANCE = 2
#: Shingles hashed at a time.
SHINGLES = 1 << 16
_CHECK = 0b101011100011  # generator of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _fingerprint(text: str | None, words_per_shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(starts), SHINGLES):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[k:k + SHINGLES], ends[k:k + SHINGLES], strict=True)], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, words_per_shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed whole number.

    Words are split at ASCII white space with A-Z lower-cased.  A text with fewer words than a
    shingle is one shingle; an empty or null text has the fingerprint zero.
    """
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    return hashed(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words after division by the code's generator."""
    words = words.astype(np.int64)
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (_CHECK << (bit - 11)), words)
    return words


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For every remainder, the one pattern of at most three wrong bits that leaves it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(1 << 11, np.int64)
    table[_syndrome(patterns)] = patterns
    return table


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _errors()[_syndrome(words)]) >> 11


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of every fingerprint: its own (``home``), and those of its one-bit neighbours."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        parts = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << size) - 1) for at, size in SEGMENTS]
        for k, (at, size) in enumerate(SEGMENTS):
            after = parts[(k + 1) % 3]
            width = SEGMENTS[(k + 1) % 3][1]
            base = (k << 35) | (parts[k] << 12)
            home = base | codeword_index(after)
            near = np.sort(np.stack([home, *(base | codeword_index(after ^ (1 << b)) for b in range(width))], axis=1), axis=1)
            new = np.concatenate([np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]], axis=1)
            owner = np.repeat(np.arange(len(prints)), new.sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(prints[owner]), pa.array(near[new]), pa.array(near[new] == home[owner])], ["print", "key", "home"])


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints ``print`` that connect all those at most two bits apart.

    Where few fingerprints share a key, each close pair is linked.  Where many do, pairs would
    grow with their square; there, each fingerprint is linked to the smallest of those that
    reach a common value by changing one bit at most, which connects the same fingerprints.
    Each fingerprint has many keys, of which size estimates know nothing: the joins are sort-merge
    joins, as otherwise the keys of a large corpus would be broadcast.
    """
    keys = prints.mapInArrow(_keys, "print long, key long, home boolean")
    crowded = F.col("homes") > PAIRED
    homes = keys.where("home").select("key", F.col("print").alias("other"))
    sizes = homes.groupBy("key").agg(F.count("*").alias("homes"))
    few, many = sizes.where(~crowded).select("key"), sizes.where(crowded).select("key")
    pairs = (keys.join(homes.join(few.hint("merge"), "key").hint("merge"), "key")
             .where((F.col("print") < F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= MAX_DISTANCE))
             .select(F.col("print").alias("a"), F.col("other").alias("b")))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)])
    between = (keys.join(many.hint("merge"), "key").select("print").distinct()
               .select("print", F.explode(flips).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("between")))
    stars = between.groupBy("between").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return pairs.unionByName(stars.select(F.explode("prints").alias("a"), F.array_min("prints").alias("b")).where("a != b"))


def _grouped(prints: DataFrame) -> DataFrame:
    """Add to stored rows with a ``fingerprint`` the group of each, as ``component``."""
    distinct = prints.select(F.col("fingerprint").alias("print")).distinct()
    components = connected_components(link_fingerprints(distinct))
    return (prints.join(components, prints["fingerprint"] == components["node"], "left")
            .select(*prints.columns, F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """The ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Texts are linked if their fingerprints differ in at most two bits; ``component_id`` is the
    smallest id reachable over links, a text's own included.  Rows with equal texts, repeated
    rows and empty texts (fingerprint zero) are linked like any others; null ids are passed over
    when the smallest is taken.
    """
    checkpoint_root(docs.sparkSession)
    grouped = _grouped(docs.select("doc_id", fingerprint("text", words_per_shingle).alias("fingerprint")).checkpoint())
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Keep one row of each group of near-duplicates: the first of those with the smallest id.

    Null ids come last, so every group keeps a row.  Rows are numbered once and stored with their
    numbers: another scan of ``docs`` may split its files otherwise and number other rows alike.
    """
    spark = docs.sparkSession
    path = work_path(spark, "numbered-texts")
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"),
                fingerprint("text", words_per_shingle).alias("fingerprint")).write.parquet(path)
    numbered = spark.read.parquet(path)
    grouped = _grouped(numbered.select("row", F.col("doc.doc_id").alias("doc_id"), "fingerprint"))
    place = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "row").alias("place")
    first = grouped.groupBy("component").agg(F.min(place).alias("first"))
    dropped = grouped.join(first, "component").where(F.col("row") != F.col("first.row")).select("row")
    return numbered.join(dropped, "row", "left_anti").select("doc.*")
