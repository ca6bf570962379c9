"""Reading a folder of extract files into the lines table.

Files are split by byte range like any text file, so one large file is read by many tasks.  Each
task stores its lines with the split they stand in and their place there; counting the lines of
every split then gives exact line numbers, whatever the splits.  A file that cannot be read
fails the job, so that no readings go missing unnoticed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from continuum.config import CSV_LINES_SCHEMA
from continuum.session import work_path

_STORED = "file_name string, split long, row long, line string"


def list_extracts(spark: SparkSession, folder: str, suffix: str = ".csv") -> list[str]:
    """Paths of the files directly in ``folder`` whose names end in ``suffix``; none where there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found = [status.getPath() for status in files.listStatus(path) if status.isFile()]
    return sorted(p.toString() for p in found if p.getName().endswith(suffix))


def read_extracts(spark: SparkSession, paths: list[str], encoding: str = "ISO-8859-1") -> DataFrame:
    """Lines table ``(file_name, line_no, line)`` of the files, stored below the session's work folder.

    Lines end at a line feed, with or without a carriage return before it.  Blank lines count.
    """
    if not paths:
        return spark.createDataFrame([], CSV_LINES_SCHEMA)
    # The text source hands on the bytes of each line as they are; paths are taken literally.
    raw = spark.read.option("lineSep", "\n").text([re.sub(r"([{}\[\]*?\\])", r"\\\1", p) for p in paths])
    line = F.regexp_replace(F.decode(F.col("value").cast("binary"), encoding), r"\r\z", "")
    path = work_path(spark, "extract-lines")
    raw.select(F.element_at(F.split(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/"), -1).alias("file_name"),
               F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"),
               line.alias("line")).write.parquet(path)
    stored = spark.read.schema(_STORED).parquet(path)
    # A few numbers for each split; its rows are numbered without gaps.
    splits = stored.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return stored.join(starts, ["file_name", "split"]).select("file_name", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line")


def read_csv_folder(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Lines table of every ``.csv`` file directly in ``folder``; an empty or missing folder gives no rows."""
    return read_extracts(spark, list_extracts(spark, folder), encoding)
