"""Incremental ingest of extract files: as a stream of landing files or as batch reruns.

Files land in a folder as the lines table ``(file_name, line_no, line)``, one whole
extract file per landed file.  Each batch of new files is parsed on its own (a file's
header arrives with its lines); its unreadable lines go to the quarantine log, and its readings
bring the stored wide table up to date, as ``wide_state`` describes.

Exactly once: Spark's file source records which files each micro-batch read, and a batch that was
committed is never added again.  Batch reruns (``ingest_new_files``) keep a record of ingested
file names next to the state and commit it last.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from continuum.config import CSV_LINES_SCHEMA
from continuum.operators.readings import CSV_ORDER, typed_readings_with_flags
from continuum.session import store
from continuum.sources import csv_lines as csv
from continuum.streaming import batchlog, wide_state

QUARANTINE_SCHEMA = T.StructType([*CSV_LINES_SCHEMA.fields, T.StructField("reason", T.StringType())])
FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def apply_batch(spark: SparkSession, lines: DataFrame, state_root: str, bid: str, on_change: wide_state.OnChange | None = None) -> None:
    """Add a batch of whole files to the logs, unless that was done before, and refresh the wide table."""
    if not batchlog.is_committed(spark, state_root, bid):
        readable = F.col("reason").isNull()
        fields = csv.with_raw_fields(csv.classify_lines(lines))
        stored = store(typed_readings_with_flags(fields, [*CSV_ORDER, "reason", F.when(~readable, F.col("line")).alias("line")]), "batch-readings")
        batchlog.write_part(stored.where(~readable).select(*CSV_ORDER, "line", "reason"), state_root, "quarantine", bid)
        wide_state.add_readings(stored.where(readable), CSV_ORDER, state_root, bid)
        batchlog.commit(spark, state_root, bid, lines.select("file_name").distinct())
    wide_state.refresh(spark, state_root, CSV_ORDER, on_change)


def read_csv_wide(spark: SparkSession, state_root: str) -> DataFrame:
    """The stored CSV wide table."""
    return wide_state.read_wide(spark, state_root)


def read_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    return batchlog.read_kind(spark, state_root, "quarantine", QUARANTINE_SCHEMA).drop("batch")


def ingested_files(spark: SparkSession, state_root: str) -> DataFrame:
    return batchlog.read_committed_notes(spark, state_root, FILES_SCHEMA).select("file_name").distinct()


def start_csv_stream(spark: SparkSession, landing_dir: str, state_root: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True, on_change: wide_state.OnChange | None = None) -> StreamingQuery:
    """Stream landed extract files into the CSV state; ``available_now`` drains what has landed and stops."""
    reader = spark.readStream.schema(CSV_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each_batch(batch: DataFrame, n: int) -> None:
        apply_batch(batch.sparkSession, batch, state_root, batchlog.batch_id(n), on_change)

    writer = reader.parquet(landing_dir).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_new_files(spark: SparkSession, lines: DataFrame, state_root: str) -> int:
    """Batch rerun: fold the files of ``lines`` not ingested before into the state; returns their count."""
    new_files = store(lines.select("file_name").distinct().join(ingested_files(spark, state_root), "file_name", "left_anti"), "new-files")
    count = new_files.count()
    if count:
        apply_batch(spark, lines.join(new_files, "file_name", "left_semi"), state_root, f"r{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")
    elif batchlog.exists(spark, f"{state_root}/{batchlog.COMMITTED}"):
        wide_state.refresh(spark, state_root, CSV_ORDER)  # an earlier run may have stopped just before
    return count


def compact_csv_state(spark: SparkSession, state_root: str) -> int:
    """Merge every live batch's logs into one batch; returns how many it replaced."""
    return wide_state.compact(spark, state_root, CSV_ORDER, {"quarantine": QUARANTINE_SCHEMA})
