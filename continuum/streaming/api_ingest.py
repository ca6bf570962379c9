"""Streaming ingest of fetched datastore pages.

Landed fetches are filtered to usable ones (status 200, JSON body with success), and
pages already stored for the same (resource, offset) are skipped, so failed and
repeated fetches change nothing.  A page counts once it lies on its resource's offset chain; until
then it waits in the log of pages.  The readings of pages that came to count bring the stored
wide table up to date, as ``wide_state`` describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from continuum.config import API_PAGES_SCHEMA
from continuum.operators.readings import API_ORDER, typed_readings_with_flags
from continuum.session import SMALL_ROW_GROUPS, store
from continuum.sources import api_pages as api
from continuum.streaming import batchlog, wide_state

PAGES_SCHEMA = T.StructType([*API_PAGES_SCHEMA.fields, T.StructField("n_records", T.LongType())])
COUNTED_SCHEMA = T.StructType([API_PAGES_SCHEMA["resource_id"], API_PAGES_SCHEMA["request_offset"]])
_PAGE = ["resource_id", "request_offset"]


def stored_pages(spark: SparkSession, state_root: str) -> DataFrame:
    return batchlog.read_kind(spark, state_root, "pages", PAGES_SCHEMA).drop("batch")


def apply_batch(spark: SparkSession, fetches: DataFrame, state_root: str, bid: str, on_change: wide_state.OnChange | None = None) -> None:
    """Store the batch's new pages, add the readings of all pages that now count, and refresh the wide table."""
    if not batchlog.is_committed(spark, state_root, bid):
        sizes = api.usable_pages(fetches).select("fetch_id", *_PAGE, F.coalesce(F.size("records"), F.lit(0)).cast("long").alias("n_records"))
        before = stored_pages(spark, state_root)
        first = sizes.groupBy(*_PAGE).agg(F.min(F.struct("fetch_id", "n_records")).alias("first")).join(before.select(*_PAGE), _PAGE, "left_anti")
        fresh = fetches.join(first.select("first.*"), "fetch_id").select(*PAGES_SCHEMA.names)
        batchlog.write_part(fresh, state_root, "pages", bid, options=SMALL_ROW_GROUPS)
        pages = before.unionByName(spark.read.schema(PAGES_SCHEMA).parquet(f"{state_root}/pages/batch={bid}"))
        counted = batchlog.read_kind(spark, state_root, "counted", COUNTED_SCHEMA).select(*_PAGE)
        now = api.chain_pages(pages.select(*_PAGE, "fetch_id", "n_records")).join(counted, _PAGE, "left_anti")
        batchlog.write_part(now.select(*_PAGE), state_root, "counted", bid)
        now = spark.read.schema(COUNTED_SCHEMA).parquet(f"{state_root}/counted/batch={bid}")
        records = api.flatten_api_records(pages.join(now, _PAGE, "left_semi"), follow="none")
        wide_state.add_readings(store(typed_readings_with_flags(records, API_ORDER), "batch-readings"), API_ORDER, state_root, bid)
        batchlog.commit(spark, state_root, bid)
    wide_state.refresh(spark, state_root, API_ORDER, on_change)


def read_api_wide(spark: SparkSession, state_root: str) -> DataFrame:
    """The stored API wide table."""
    return wide_state.read_wide(spark, state_root)


def start_api_stream(spark: SparkSession, landing_dir: str, state_root: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True, on_change: wide_state.OnChange | None = None) -> StreamingQuery:
    """Stream landed fetches into the API state; ``available_now`` drains what has landed and stops."""
    reader = spark.readStream.schema(API_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each_batch(batch: DataFrame, n: int) -> None:
        apply_batch(batch.sparkSession, batch, state_root, batchlog.batch_id(n), on_change)

    writer = reader.parquet(landing_dir).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def compact_api_log(spark: SparkSession, state_root: str) -> int:
    """Merge every live batch's logs into one batch; returns how many it replaced."""
    return wide_state.compact(spark, state_root, API_ORDER, {"pages": PAGES_SCHEMA, "counted": COUNTED_SCHEMA})
