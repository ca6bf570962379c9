"""A source's wide table, stored and kept current batch by batch.

Each batch of readings adds two logs: ``sums``, the sum and count of each core label by pivot key,
and ``names``, the last name of each set id in input order.  Repeated readings in later batches
therefore still average together, and names follow the input order in whatever order it arrives.

The wide table is stored in parts, one for each year of a distributor.  After a batch is
committed, the parts that it touched are computed anew from the logs and replaced: those with
keys of the batch, and those with rows of a set that the batch renamed.  All other parts stay as
they are.  A part's rows depend on the logs alone, so a batch stopped at any point is simply
repeated.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from continuum.config import CORE_INDICATORS, PARTITION_COLUMNS, PIVOT_KEY, UNKNOWN_SET_NAME, WIDE_COLUMNS, WIDE_SCHEMA
from continuum.operators import quality
from continuum.operators.merge import merge_sources
from continuum.operators.readings import add_sums, latest_names_in_order, means_from_sums, reading_sums
from continuum.session import SMALL_ROW_GROUPS, store
from continuum.sinks.tables import read_partitioned, replace_parts
from continuum.streaming import batchlog

SUMS_SCHEMA = T.StructType(
    [WIDE_SCHEMA[c] for c in PIVOT_KEY]
    + [f for ind in CORE_INDICATORS for f in (
        T.StructField(f"sum_{ind}", T.DecimalType(38, 12)), T.StructField(f"rest_{ind}", T.DoubleType()), T.StructField(f"n_{ind}", T.LongType()))]
)
_DONE_SCHEMA = T.StructType([T.StructField("done", T.BooleanType()), T.StructField("batch", T.StringType())])
_TYPES = {"line_no": T.IntegerType(), "position": T.IntegerType(), "request_offset": T.LongType()}

# Parts are read and replaced by one refresh at a time, also where two streams feed one merged table.
_REFRESHING = threading.Lock()

OnChange = Callable[[DataFrame], None]


def names_schema(order: list[str]) -> T.StructType:
    fields = [T.StructField(c, _TYPES.get(c, T.StringType())) for c in [*order, "set_name"]]
    return T.StructType([T.StructField("set_id", T.StringType()), T.StructField("last", T.StructType(fields))])


def add_readings(typed: DataFrame, order: list[str], root: str, bid: str) -> None:
    """Write what a batch of typed readings adds to the logs, and the contract check of its own rows."""
    batchlog.write_part(reading_sums(typed), root, "sums", bid)
    batchlog.write_part(latest_names_in_order(typed, order), root, "names", bid)
    own = means_from_sums(typed.sparkSession.read.schema(SUMS_SCHEMA).parquet(f"{root}/sums/batch={bid}"))
    batchlog.write_part(quality.failure_cases(own.withColumn("set_name", F.lit(None).cast("string")).select(*WIDE_COLUMNS)), root, "checks", bid)


def read_wide(spark: SparkSession, root: str) -> DataFrame:
    """The stored wide table; empty before the first batch."""
    if not batchlog.exists(spark, f"{root}/wide"):
        return spark.createDataFrame([], WIDE_SCHEMA)
    return read_partitioned(spark, f"{root}/wide")


def refresh(spark: SparkSession, root: str, order: list[str], on_change: OnChange | None = None) -> None:
    """Replace the parts touched by committed batches that no refresh has covered yet.

    ``on_change`` gets the parts (year, distributor) after they were replaced, before the batches count as covered.
    """
    live = {r.batch for r in batchlog.live_batches(spark, root).collect()}
    covered = {r.batch for r in spark.read.schema(_DONE_SCHEMA).parquet(f"{root}/refreshed").select("batch").distinct().collect()} \
        if batchlog.exists(spark, f"{root}/refreshed") else set()
    pending = sorted(live - covered)
    if not pending:
        return
    with _REFRESHING:
        sums = batchlog.read_kind(spark, root, "sums", SUMS_SCHEMA)
        names = batchlog.read_kind(spark, root, "names", names_schema(order))
        latest = names.groupBy("set_id").agg(F.max("last").alias("last"), F.max(F.col("batch").isin(pending)).alias("is_new"))
        latest = store(latest.select("set_id", F.col("last.set_name").alias("latest_name"), "is_new"), "set-names")
        renamed = read_wide(spark, root).join(latest.where("is_new"), "set_id").where("set_name != latest_name")
        touched = sums.where(F.col("batch").isin(pending)).select(*PARTITION_COLUMNS).unionByName(renamed.select(*PARTITION_COLUMNS))
        parts = store(touched.distinct(), "touched-parts")
        rows = means_from_sums(add_sums(sums.join(parts, PARTITION_COLUMNS, "left_semi"))).join(latest, "set_id", "left")
        replace_parts(rows.withColumn("set_name", F.coalesce("latest_name", F.lit(UNKNOWN_SET_NAME))).select(*WIDE_COLUMNS), f"{root}/wide")
        if on_change:
            on_change(parts)
    for bid in pending:
        mark_refreshed(spark, root, bid)


def mark_refreshed(spark: SparkSession, root: str, bid: str) -> None:
    batchlog.write_part(spark.range(1).select(F.lit(True).alias("done")), root, "refreshed", bid)


def merge_into(spark: SparkSession, csv_root: str, api_root: str, merged_root: str) -> OnChange:
    """An ``on_change`` for both sources' refreshes that merges the changed parts, API first, into a third table."""
    def merge(parts: DataFrame) -> None:
        csv_rows, api_rows = (read_wide(spark, root).join(parts, PARTITION_COLUMNS, "left_semi") for root in (csv_root, api_root))
        replace_parts(merge_sources(csv_rows, api_rows), f"{merged_root}/wide")
    return merge


def compact(spark: SparkSession, root: str, order: list[str], kept: dict[str, T.StructType]) -> int:
    """Merge every live batch's logs into one batch; returns how many it replaced.

    Sums add up, names keep the overall last one, and the logs in ``kept`` are joined up, so all tables
    read the same before and after.
    """
    live = [r.batch for r in batchlog.live_batches(spark, root).collect()] if batchlog.exists(spark, f"{root}/{batchlog.COMMITTED}") else []
    if len(live) < 2:
        return 0
    bid = f"c{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    names = batchlog.read_kind(spark, root, "names", names_schema(order))
    batchlog.write_part(add_sums(batchlog.read_kind(spark, root, "sums", SUMS_SCHEMA)), root, "sums", bid)
    batchlog.write_part(names.groupBy("set_id").agg(F.max("last").alias("last")), root, "names", bid)
    for kind, schema in kept.items():
        batchlog.write_part(batchlog.read_kind(spark, root, kind, schema).drop("batch"), root, kind, bid, options=SMALL_ROW_GROUPS)
    batchlog.record_superseded(spark, root, bid, live)
    mark_refreshed(spark, root, bid)
    batchlog.commit(spark, root, bid)
    return len(live)
