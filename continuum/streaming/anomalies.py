"""Anomaly alerts kept current as monthly rows arrive.

Each batch of arriving rows is appended to the row log.  Only the sets the batch
touched are rescored: all stored rows of those sets are read back (a semi join on the
set key), their baselines recomputed over the grown history, and their alerts replaced.
The reader keeps, per set, the alerts of the latest batch that rescored it, so an alert
that no longer holds disappears.  The row log is bucketed by a hash of the set key, so
a batch reads only the buckets of the sets it touched: work per batch grows with the
touched sets' history, not with the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from continuum.config import ANOMALY_THRESHOLD, WIDE_SCHEMA
from continuum.operators.anomalies import anomaly_report, zscore_rows
from continuum.streaming import batchlog

SET = ["distributor", "set_id"]
ALERT_SCHEMA = T.StructType([
    T.StructField("distributor", T.StringType()), T.StructField("indicator", T.StringType()),
    T.StructField("set_id", T.StringType()), T.StructField("set_name", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("value", T.DoubleType()), T.StructField("hist_mean", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
])
SET_SCHEMA = T.StructType([T.StructField("distributor", T.StringType()), T.StructField("set_id", T.StringType())])


BUCKETS = 64
ROWS_SCHEMA = T.StructType(WIDE_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("distributor", "set_id"), F.lit(BUCKETS)).cast("int")


def _write_rows(rows: DataFrame, state_root: str, bid: str) -> None:
    """Add rows to the row log.

    Tasks sort what they write by bucket, so each gets a few buckets and not the whole of a large landed file.
    """
    batchlog.write_part(rows.repartition("bucket"), state_root, "rows", bid, ["bucket"])


def apply_batch(spark: SparkSession, rows: DataFrame, state_root: str, bid: str,
                threshold: float = ANOMALY_THRESHOLD) -> None:
    _write_rows(rows.withColumn("bucket", _bucket()), state_root, bid)
    current = spark.read.schema(ROWS_SCHEMA).parquet(f"{state_root}/rows/batch={bid}")
    touched = current.select(*SET, "bucket").distinct()
    batchlog.write_part(touched.drop("bucket"), state_root, "touched", bid)
    # At most BUCKETS small integers reach the driver; they prune the row log's folders.
    buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
    committed = batchlog.read_kind(spark, state_root, "rows", ROWS_SCHEMA) \
        .where(F.col("bucket").isin(buckets) & (F.col("batch") != bid)).drop("batch")
    history = committed.unionByName(current).join(touched, [*SET, "bucket"], "left_semi").drop("bucket")
    batchlog.write_part(anomaly_report(zscore_rows(history), threshold), state_root, "alerts", bid)
    batchlog.commit(spark, state_root, bid)


def read_alerts(spark: SparkSession, state_root: str) -> DataFrame:
    """Current alerts: per set, those of the latest batch that rescored it."""
    touched = batchlog.read_kind(spark, state_root, "touched", SET_SCHEMA)
    latest = touched.groupBy(*SET).agg(F.max("batch").alias("batch"))
    alerts = batchlog.read_kind(spark, state_root, "alerts", ALERT_SCHEMA)
    return alerts.join(latest, [*SET, "batch"], "left_semi").drop("batch")


def start_anomaly_stream(spark: SparkSession, landing_dir: str, state_root: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(WIDE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(landing_dir)

    def each_batch(batch: DataFrame, n: int) -> None:
        apply_batch(batch.sparkSession, batch, state_root, batchlog.batch_id(n))

    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def compact_anomaly_log(spark: SparkSession, state_root: str) -> int:
    """Replace the live batches by one holding all rows, touched sets and current alerts.

    The compacted batch's id sorts right after the newest batch it replaces and before any
    later micro-batch; the row log keeps every row, bucketed as before.
    """
    if not batchlog.exists(spark, f"{state_root}/{batchlog.COMMITTED}"):
        return 0
    live = sorted(r.batch for r in batchlog.live_batches(spark, state_root).collect())
    if len(live) < 2:
        return 0
    bid = f"{live[-1]}-compact"
    rows = batchlog.read_kind(spark, state_root, "rows", ROWS_SCHEMA).drop("batch")
    _write_rows(rows, state_root, bid)
    touched = batchlog.read_kind(spark, state_root, "touched", SET_SCHEMA).select(*SET).distinct()
    batchlog.write_part(touched, state_root, "touched", bid)
    batchlog.write_part(read_alerts(spark, state_root), state_root, "alerts", bid)
    batchlog.record_superseded(spark, state_root, bid, live)
    batchlog.commit(spark, state_root, bid)
    return len(live)
