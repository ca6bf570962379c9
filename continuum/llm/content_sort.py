"""Exact duplicates found by sorting texts by content.

Sampled splitters deal the texts over tasks in one order, each task sorts its share, and equal
texts end up side by side, where neighbours are compared in full.  The order is that of the
texts' first bytes, then of a digest, then of the ids: splitters stay small however long the
texts are, and a text that a third of all rows repeat is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from continuum.llm.scan import groups_for, text_bytes
from continuum.session import work_path

#: Leading bytes of a text by which it is sorted before its digest.
HEAD_BYTES = 32
#: Text bytes that one task sorts at most, on average.
TASK_BYTES = 1 << 27

_RUNS = "doc_id long, digest string, part int, run long, leads boolean, edge string, content binary"


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number runs of equal neighbours, and add the task's first and last text for its neighbours to compare."""
    part, run, last = TaskContext.get().partitionId(), -1, None

    def batch_of(ids, digests, runs, leads, edge=None, content=None):
        n = len(runs)
        return pa.RecordBatch.from_arrays([
            ids, digests, pa.array(np.full(n, part, np.int32)), pa.array(runs), pa.array(leads),
            pa.array([edge] * n, pa.string()), pa.array([content] * n, pa.binary())],
            ["doc_id", "digest", "part", "run", "leads", "edge", "content"])

    def edge_of(name, content, at):
        nothing = pa.nulls(1, pa.int64()), pa.nulls(1, pa.string())
        return batch_of(*nothing, np.array([at], np.int64), np.array([False]), name, content)

    for batch in batches:
        if not batch.num_rows:
            continue
        content = batch.column("content")
        if last is None:
            yield edge_of("first", content[0].as_py(), 0)
        equal = pc.equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        leads = np.concatenate(([content[0].as_py() != last], ~equal.astype(bool)))
        runs = run + np.cumsum(leads)
        run, last = int(runs[-1]), content[-1].as_py()
        yield batch_of(batch.column("doc_id"), batch.column("digest"), runs, leads)
    if last is not None:
        yield edge_of("last", last, run)


def _homes(stored: DataFrame) -> list[tuple[int, int, int]]:
    """(task, home task, home run) of each task whose first run continues one of an earlier task.

    The driver sees a few numbers for each task, never a text.
    """
    edges = stored.where(F.col("edge").isNotNull())
    last_run = {r.part: r.run for r in edges.where("edge = 'last'").select("part", "run").collect()}
    follows = list(pairwise(sorted(last_run)))
    if not follows:
        return []
    pairs = stored.sparkSession.createDataFrame(follows, "before int, part int")
    before = edges.where("edge = 'last'").select(F.col("part").alias("before"), F.col("content").alias("content_before"))
    continued = {r.part for r in pairs.join(before, "before").join(edges.where("edge = 'first'").select("part", "content"), "part")
                 .where(F.col("content") == F.col("content_before")).select("part").collect()}
    homes: dict[int, tuple[int, int]] = {}
    for earlier, part in follows:
        if part in continued:
            homes[part] = homes[earlier] if last_run[earlier] == 0 and earlier in homes else (earlier, last_run[earlier])
    return [(part, *home) for part, home in homes.items()]


def exact_duplicates(docs: DataFrame, normalized: Column | None = None, keep_largest: bool = False) -> DataFrame:
    """Group the rows of ``docs (doc_id, text)`` whose texts are equal byte for byte.

    Returns for every row ``doc_id``, ``keep_id`` (the smallest id of its group, or the largest),
    ``group_size``, ``kept`` (true for one row of each group) and ``digest``, the SHA-256 of the
    text as compared.  ``normalized`` is the text to compare, the column ``text`` unless given.  A
    null text counts as empty.  A null id is kept only where its group has no other; of repeated
    rows one stays.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col("text") if normalized is None else normalized, F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("content")).select(
        "*", F.sha2("content", 256).alias("digest"), F.substring("content", 1, HEAD_BYTES).alias("head"))
    by_id = F.desc_nulls_last("doc_id") if keep_largest else F.asc_nulls_last("doc_id")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), groups_for(text_bytes(docs), TASK_BYTES))
    in_order = texts.repartitionByRange(tasks, "head", "digest", by_id) \
        .sortWithinPartitions("head", "digest", "content", by_id)
    path = work_path(spark, "sorted-texts")
    in_order.select("doc_id", "digest", "content").mapInArrow(_mark_runs, _RUNS).write.parquet(path)
    stored = spark.read.schema(_RUNS).parquet(path)

    rows = stored.where(F.col("edge").isNull()).drop("edge", "content")
    homes = spark.createDataFrame(_homes(stored), "part int, home int, home_run long").withColumn("run", F.lit(0).cast("long"))
    best = F.max if keep_largest else F.min
    # A run is a task's share of a group, so even the largest group is joined in parts.
    runs = rows.groupBy("part", "run").agg(F.count("*").alias("n"), best("doc_id").alias("best")).join(
        F.broadcast(homes), ["part", "run"], "left").select(
        "part", "run", "n", "best", F.coalesce("home", "part").alias("home"), F.coalesce("home_run", "run").alias("home_run"))
    groups = runs.groupBy("home", "home_run").agg(F.sum("n").alias("group_size"), best("best").alias("keep_id"))
    return rows.join(runs.drop("n", "best").join(groups, ["home", "home_run"]), ["part", "run"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("leads") & (F.col("part") == F.col("home")) & (F.col("run") == F.col("home_run"))).alias("kept"), "digest")
