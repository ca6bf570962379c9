"""Paging the open-data datastore API into the fetch log.

Records of a resource have fixed places, so each resource is cut into ranges of places that
tasks page side by side: the data source below has one input partition for each range.  Within
a range the offset advances by the records received, and no request asks beyond the range's
end, so the pages of all ranges form one gapless chain.  Nobody asks the API how long a resource
is: runs open more and more ranges until one meets an empty page.

Every fetch, failed ones included, becomes a row of the log (the ``api_pages`` table).  What to
fetch next follows from the log alone: a place where one page ends and no other starts.  A
stopped job therefore goes on where it was, and never fetches a logged page again.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from continuum.config import API_PAGES_SCHEMA
from continuum.session import SMALL_ROW_GROUPS

# fetch(resource_id, offset, limit) -> (HTTP status, body text or None)
Fetcher = Callable[[str, int, int], tuple[int, "str | None"]]

#: The log's columns, and the number of records in each usable page.
LOG_SCHEMA = T.StructType([*API_PAGES_SCHEMA.fields, T.StructField("n_records", T.LongType())])

#: Ranges that one run opens for each resource at most.
MOST_RANGES = 4096

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_fetcher(base_url: str, timeout: float = 60.0) -> Fetcher:
    """A fetcher issuing GET ``base_url?resource_id=..&limit=..&offset=..``."""
    def fetch(resource_id: str, offset: int, limit: int):
        query = urllib.parse.urlencode({"resource_id": resource_id, "limit": limit, "offset": offset})
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None
        except (urllib.error.URLError, TimeoutError, OSError):
            return 599, None
    return fetch


def _records_in(status: int, body: str | None) -> int | None:
    """Record count of a successful page, or None when the response is not a usable page."""
    try:
        doc = json.loads(body) if status == 200 and body is not None else None
    except ValueError:
        return None
    if not isinstance(doc, dict) or doc.get("success") is not True:
        return None
    return len((doc.get("result") or {}).get("records") or [])


@dataclass
class PlaceRange(InputPartition):
    """Places ``start`` to ``end`` of one resource, which one task pages in order."""

    resource_id: str
    start: int
    end: int


@dataclass
class Paging:
    """How pages are asked for: the page size, and how often and how patiently a failed page is tried again."""

    fetcher: Fetcher
    limit: int = 32000
    retries: int = 3
    backoff: float = 1.0

    def page(self, part: PlaceRange) -> Iterator[tuple]:
        """The fetches of a range; a page that keeps failing ends it."""
        offset = part.start
        while offset < part.end:
            limit = min(self.limit, part.end - offset)
            for attempt in range(self.retries + 1):
                status, body = self.fetcher(part.resource_id, offset, limit)
                records = _records_in(status, body)
                yield (int.from_bytes(os.urandom(8), "big") >> 1, part.resource_id, offset, limit,
                       dt.datetime.now(dt.timezone.utc), int(status), body, records)
                if records is not None:
                    break
                if attempt < self.retries:
                    time.sleep(self.backoff * 2 ** attempt)
            if not records:
                return
            offset += records


def _page_source(paging: Paging, ranges: list[PlaceRange]) -> type[DataSource]:
    class Reader(DataSourceReader):
        def partitions(self):
            return ranges

        def read(self, partition):
            return paging.page(partition)

    class DatastorePages(DataSource):
        @classmethod
        def name(cls):
            return "datastore_pages"

        def schema(self):
            return LOG_SCHEMA

        def reader(self, schema):
            return Reader()

    return DatastorePages


def next_ranges(spark: SparkSession, resources: list[str], log: DataFrame | None, size: int, new: int) -> list[PlaceRange]:
    """The places to page next: gaps in the log, and ``new`` ranges behind each resource that has not ended.

    Only the ends that no page follows reach the driver: one for each resource, and one for each range cut short.
    """
    if log is None:
        return [PlaceRange(r, k * size, (k + 1) * size) for r in resources for k in range(new)]
    pages = log.where(F.col("n_records").isNotNull()).select("resource_id", "request_offset", "n_records")
    ends = pages.where("n_records > 0").select("resource_id", (F.col("request_offset") + F.col("n_records")).alias("request_offset"))
    starts = spark.createDataFrame([(r, 0) for r in resources], "resource_id string, request_offset long")
    open_ends = ends.unionByName(starts).distinct().join(pages, ["resource_id", "request_offset"], "left_anti")
    state = pages.groupBy("resource_id").agg(F.max(F.col("request_offset") + F.col("n_records")).alias("reached"), F.min("n_records").alias("least"))
    ranges = []
    for resource_id, place, reached, least in open_ends.join(state, "resource_id", "left").where(F.col("resource_id").isin(resources)).collect():
        end = (place // size + 1) * size
        ranges.append(PlaceRange(resource_id, place, end))
        if reached is None or (place == reached and least > 0):
            ranges += [PlaceRange(resource_id, end + k * size, end + (k + 1) * size) for k in range(new - 1)]
    return ranges


def page_resources(spark: SparkSession, resources: list[str], fetcher: Fetcher, log_path: str, limit: int = 32000,
                   range_size: int = 32000, first_ranges: int = 8, retries: int = 3, backoff: float = 1.0) -> int:
    """Page every resource to its end, adding all fetches to the log at ``log_path``; returns the runs made.

    Raises an error if a page still fails after ``retries`` repeats.  What was fetched until then is
    logged, and the next call goes on from there.
    """
    runs = 0
    while True:
        log = spark.read.schema(LOG_SCHEMA).parquet(log_path) if _exists(spark, log_path) else None
        ranges = next_ranges(spark, resources, log, range_size, min(first_ranges << runs, MOST_RANGES))
        if not ranges:
            return runs
        spark.dataSource.register(_page_source(Paging(fetcher, limit, retries, backoff), ranges))
        seen, run = Observation(), uuid.uuid4().hex
        spark.read.format("datastore_pages").load().observe(seen, F.count_if(F.col("n_records").isNull()).alias("failures")) \
            .withColumn("run", F.lit(run)).write.mode("append").options(**SMALL_ROW_GROUPS).parquet(log_path)
        runs += 1
        if seen.get["failures"]:
            _check_all_came(spark.read.parquet(log_path).where(F.col("run") == run))


def _check_all_came(fetches: DataFrame) -> None:
    """Fail if a page that a run asked for never came."""
    pages = fetches.groupBy("resource_id", "request_offset").agg(F.max("n_records").alias("n_records"), F.count("*").alias("requests"))
    failed = pages.where(F.col("n_records").isNull()).orderBy("resource_id", "request_offset").first()
    if failed:
        raise RuntimeError(f"page {failed.resource_id}@{failed.request_offset} failed {failed.requests} times; all other pages fetched are logged")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
