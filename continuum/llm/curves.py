"""Nearest neighbours from shifted Hilbert curves.

Each ordering turns the vectors by its own rotation, shifts them, cuts a few coordinates into
cells and walks the cells along a Hilbert curve, so vectors near each other mostly get near
places.  Spark sorts every ordering by range; a query is compared exactly with the vectors
around its place, and the best of all orderings are merged.  Cells are cut so finely that a tight
group of vectors is walked like a table of its own, and larger tables have more vectors around a place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from continuum.session import checkpoint_root

#: Orderings, and the fewest places in a block; a query meets its own block and both neighbours.
ORDERINGS, BLOCK = 40, 512
#: Rows from which blocks grow, and the power of the rows with which they do.
ROWS, POWER = 50_000, 0.8
#: Rotated coordinates that an ordering uses, bits of each, and how many of them fit in one whole number together.
COORDINATES, BITS, TOGETHER = 12, 20, 5
PLACES = [f"place{k}" for k in range(BITS // TOGETHER)]


def block_size(rows: int) -> int:
    """Places in a block of a table with so many rows."""
    return round(BLOCK * max(1.0, rows / ROWS) ** POWER)


def hilbert_places(cells: np.ndarray, bits: int, together: int | None = None) -> np.ndarray:
    """The place along the Hilbert curve of each row of cell coordinates, below 2**bits each.

    With ``together``, places are cut into whole numbers of so many bits of each coordinate, highest first.

    Works through the bits from the highest: each level's cell order is reflected and swapped
    as the levels above demand.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            high = (axis >> level & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(high, low, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flip = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flip
    places = np.zeros((bits // (together or bits), axes.shape[1]), np.int64)
    for level in range(bits - 1, -1, -1):
        place = places[(bits - 1 - level) // (together or bits)]
        for axis in axes:
            place <<= 1
            place |= axis >> level & 1
    return places if together else places[0]


@lru_cache(maxsize=ORDERINGS)
def _turn(size: int, ordering: int) -> tuple[np.ndarray, np.ndarray]:
    draw, used = np.random.default_rng(ordering), min(COORDINATES, size)
    return np.linalg.qr(draw.standard_normal((size, size)))[0][:, :used], draw.random(used)


def ordered_places(vectors: np.ndarray, ordering: int, spread: float) -> np.ndarray:
    """Places of centred vectors in one ordering, as whole numbers to sort by one after the other."""
    turn, shift = _turn(vectors.shape[1], ordering)
    cells = np.floor((vectors @ turn / spread + 2.5 + shift) / 6 * (1 << BITS)).clip(0, (1 << BITS) - 1)
    return hilbert_places(cells, BITS, TOGETHER)


def _places(batches: Iterator[pa.RecordBatch], center: np.ndarray, spread: float, orderings: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(center)) - center
        for k in range(orderings):
            places = ordered_places(vectors, k, spread)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(vectors), k, np.int32)), *map(pa.array, places), batch.column(0)], ["ordering", *PLACES, "vec_id"])


def _nearest(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of one block's vectors for every query that meets the block."""
    queries, others, found = rows[rows["asks"]], rows[~rows["asks"]], []
    if len(queries) and len(others):
        vectors, ids = np.stack(others["vector"].to_numpy()).astype(np.float64), others["vec_id"].to_numpy()
        for query, vector in zip(queries["vec_id"], queries["vector"], strict=True):
            distance = np.sqrt(((vectors - np.asarray(vector, np.float64)) ** 2).sum(axis=1))
            distance[ids == query] = np.inf
            best = np.lexsort((ids, distance))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": distance[best]}))
    out = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return out[np.isfinite(out["score"].astype(float))]


def nearest_neighbors(vectors: DataFrame, is_query: Column, k: int = 10, orderings: int = ORDERINGS, block: int | None = None) -> DataFrame:
    """For every row of ``vectors (vec_id, embedding)`` for which ``is_query`` holds, the ``k`` nearest others found.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id.  Rows with a null id, and vectors that are null,
    zero, of another length than most, or hold a null or non-finite number take no part; of rows
    that share an id, one does.  Tables of up to ``block`` rows are compared in full; on larger
    ones, more orderings or larger blocks find more of the true neighbours.  Unless given,
    ``block`` follows from the number of rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    numbers = F.col("vector")
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
              .where(F.col("vec_id").isNotNull() & F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                     & F.exists(numbers, lambda x: x != 0))
              .groupBy("vec_id").agg(F.max("vector").alias("vector")))
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], schema)
    size, block = size["size"], block or block_size(size["count"])
    usable = usable.where(F.size("vector") == size)
    moments = usable.agg(*[f(F.get("vector", F.lit(i))) for f in (F.avg, F.var_pop) for i in range(size)]).first()
    center, spread = np.array(moments[:size]), float(np.sqrt(np.mean(moments[size:]))) or 1.0

    order = ["ordering", *PLACES, "vec_id"]
    schema_placed = f"ordering int, {', '.join(f'{p} long' for p in PLACES)}, vec_id long"
    placed = (usable.mapInArrow(partial(_places, center=center, spread=spread, orderings=orderings), schema_placed)
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("ordering", "vec_id", F.monotonically_increasing_id().alias("row")).checkpoint())
    # Rows are numbered within each sorted partition; adding the rows of earlier partitions gives
    # places within the whole order without gathering it.
    part = F.shiftright("row", 33)
    counts = dict(placed.groupBy(part.alias("part")).count().collect())
    before = {p: sum(n for q, n in counts.items() if q < p) for p in counts}
    offsets = spark.createDataFrame(list(before.items()), "part int, before long")
    blocks = (placed.join(offsets, part == F.col("part"))
              .select("ordering", "vec_id", F.floor((F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)) / block).alias("block"))
              .join(usable, "vec_id"))
    role = lambda shift, asks: F.struct((F.col("block") + shift).alias("block"), F.lit(asks).alias("asks"))
    roles = F.when(is_query, F.array(role(0, False), *[role(shift, True) for shift in (-1, 0, 1)])).otherwise(F.array(role(0, False)))
    found = (blocks.select("ordering", "vec_id", "vector", F.inline(roles)).groupBy("ordering", "block")
             .applyInPandas(lambda rows: _nearest(rows, k), "query_id long, vec_id long, score double").distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
