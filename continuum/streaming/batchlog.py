"""Append-only, batch-keyed logs for exactly-once stream and rerun state.

Each micro-batch (or batch rerun) writes its contribution to ``<root>/<kind>/batch=<id>``
with overwrite, so a retried batch replaces its own output instead of adding to it.
A batch counts only once its entry under ``<root>/committed`` exists; that entry is
written last, so a failed batch leaves the visible state unchanged.  Readers merge
the committed contributions with ordinary aggregations.

Compaction writes the merged contributions of many batches as one new batch and lists
the batches it replaces under ``<root>/superseded``; readers skip those batches.  Nothing
is deleted, and a compaction that fails before its commit changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITTED = "committed"


def batch_id(n: int) -> str:
    """Zero-padded, text-ordered id of a micro-batch."""
    return f"b{n:012d}"


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_part(df: DataFrame, root: str, kind: str, bid: str, partition_by: list[str] | None = None,
               options: dict | None = None) -> None:
    writer = df.write.mode("overwrite").options(**options or {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{kind}/batch={bid}")


NOTES = "notes"


def commit(spark: SparkSession, root: str, bid: str, note: DataFrame | None = None) -> None:
    """Mark a batch as committed; ``note`` (for example its file names) is stored first."""
    if note is not None:
        write_part(note.coalesce(1), root, NOTES, bid)
    write_part(spark.range(1).select(F.lit(True).alias("done")), root, COMMITTED, bid)


SUPERSEDED = "superseded"
SUPERSEDED_SCHEMA = T.StructType([T.StructField("replaced_batch", T.StringType())])


def _committed_ids(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", f"{root}/{COMMITTED}").parquet(f"{root}/{COMMITTED}") \
        .select(F.col("batch").cast("string").alias("batch")).distinct()


def is_committed(spark: SparkSession, root: str, bid: str) -> bool:
    return exists(spark, f"{root}/{COMMITTED}/batch={bid}")


def live_batches(spark: SparkSession, root: str) -> DataFrame:
    """Committed batch ids that no committed compaction has replaced."""
    done = _committed_ids(spark, root)
    if not exists(spark, f"{root}/{SUPERSEDED}"):
        return done
    full = T.StructType(SUPERSEDED_SCHEMA.fields + [T.StructField("batch", T.StringType())])
    replaced = spark.read.schema(full).option("basePath", f"{root}/{SUPERSEDED}").parquet(f"{root}/{SUPERSEDED}") \
        .join(done, "batch", "left_semi").select(F.col("replaced_batch").alias("batch"))
    return done.join(replaced, "batch", "left_anti")


def read_kind(spark: SparkSession, root: str, kind: str, schema: T.StructType) -> DataFrame:
    """Every live committed contribution of ``kind`` with its ``batch`` id (empty when there is none)."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
    if not exists(spark, f"{root}/{kind}") or not exists(spark, f"{root}/{COMMITTED}"):
        return spark.createDataFrame([], full)
    parts = spark.read.schema(full).option("basePath", f"{root}/{kind}").parquet(f"{root}/{kind}")
    return parts.join(live_batches(spark, root), "batch", "left_semi")


def record_superseded(spark: SparkSession, root: str, bid: str, replaced: list[str]) -> None:
    """List the batches that batch ``bid`` replaces (takes effect when ``bid`` is committed)."""
    write_part(spark.createDataFrame([(b,) for b in replaced], SUPERSEDED_SCHEMA), root, SUPERSEDED, bid)


def read_committed_notes(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Notes of every committed batch, replaced ones included (their work still happened)."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
    if not exists(spark, f"{root}/{NOTES}") or not exists(spark, f"{root}/{COMMITTED}"):
        return spark.createDataFrame([], full)
    notes = spark.read.schema(full).option("basePath", f"{root}/{NOTES}").parquet(f"{root}/{NOTES}")
    return notes.join(_committed_ids(spark, root), "batch", "left_semi")
