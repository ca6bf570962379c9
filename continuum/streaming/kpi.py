"""Yearly KPIs maintained as stored rows arrive, with Spark's stateful aggregation.

Rows land as Parquet files of the wide table in any order.  The aggregation state per
(distributor, indicator, year) lives in Spark's state store under the checkpoint, so a
restart resumes without loss or repeats; ``update`` mode emits the keys a batch
touched, late rows for earlier years included.  Each batch's updates are logged by
batch id and the reader keeps, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from continuum.config import CORE_INDICATORS, WIDE_SCHEMA
from continuum.functions.aggregates import exact_mean
from continuum.streaming import batchlog

KPI_SCHEMA = T.StructType([
    T.StructField("distributor", T.StringType()), T.StructField("indicator", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("mean_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()), T.StructField("best_value", T.DoubleType()),
])
KEY = ["distributor", "indicator", "year"]


def start_kpi_stream(spark: SparkSession, landing_dir: str, state_root: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(WIDE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(landing_dir)
    values = rows.unpivot(["distributor", "year"], CORE_INDICATORS, "indicator", "value")
    kpis = values.groupBy(*KEY).agg(
        exact_mean("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        F.min(F.when(F.col("value") > 0, F.col("value"))).alias("min_positive"),
    ).select(*KEY, "mean_value", "max_value", F.coalesce("min_positive", F.lit(0.0)).alias("best_value"))

    def each_batch(batch: DataFrame, n: int) -> None:
        bid = batchlog.batch_id(n)
        batchlog.write_part(batch, state_root, "updates", bid)
        batchlog.commit(batch.sparkSession, state_root, bid)

    writer = kpis.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_kpis(spark: SparkSession, state_root: str) -> DataFrame:
    """Current KPIs: for each key, its row from the latest batch that updated it."""
    updates = batchlog.read_kind(spark, state_root, "updates", KPI_SCHEMA)
    latest = Window.partitionBy(*KEY).orderBy(F.desc("batch"))
    return updates.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r", "batch")


def compact_kpi_log(spark: SparkSession, state_root: str) -> int:
    """Replace the live update batches by one holding the current KPIs; returns how many it replaced.

    The compacted batch's id sorts right after the newest batch it replaces and before any
    later micro-batch, so later updates still win.
    """
    if not batchlog.exists(spark, f"{state_root}/{batchlog.COMMITTED}"):
        return 0
    live = sorted(r.batch for r in batchlog.live_batches(spark, state_root).collect())
    if len(live) < 2:
        return 0
    bid = f"{live[-1]}-compact"
    batchlog.write_part(read_kpis(spark, state_root), state_root, "updates", bid)
    batchlog.record_superseded(spark, state_root, bid, live)
    batchlog.commit(spark, state_root, bid)
    return len(live)
