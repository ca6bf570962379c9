"""Reports on what an ingest drops, averages or replaces, over readings made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from continuum.config import RAW_FIELDS, WIDE_SCHEMA
from continuum.operators import readings, revisions
from continuum.plans import ingest

RAW = "file_name string, line_no int, " + ", ".join(f"{name} string" for name in RAW_FIELDS)


def raw(spark, *rows):
    return spark.createDataFrame([("f.csv", i + 2, *row) for i, row in enumerate(rows)], RAW)


def test_dropped_readings_name_their_faults(spark):
    rows = raw(spark, ("D", "01", "10", "Sul", "2020", "1", "1,5", "DEC"), ("D", "01", " ", "Sul", "abc", "1", "NA", "DEC"),
               ("D", None, "10", "Sul", "2020", "13", "2", "DEC"))
    out = revisions.dropped_readings(rows, "csv", "file_name", F.col("line_no")).orderBy("place").collect()
    assert [(r.place, r.missing, r.raw_year, r.raw_value) for r in out] == [
        (3, ["set_id", "year", "value"], "abc", "NA"), (4, ["tax_id"], "2020", "2")]


def test_revised_readings_keep_first_and_last_values_apart(spark):
    reading = lambda value, month="1", label="DMIC": ("D", "01", "10", "Sul", "2020", month, value, label)
    rows = raw(spark, reading("1,5"), reading("4"), reading("1,50"), reading("2", "2"), reading("2,0", "2"), reading("9", label="DEC"))
    out = revisions.revised_readings(rows, "csv", ["file_name", "line_no"]).collect()
    assert [(r.month, r.indicator, r.readings, r.min_value, r.max_value, round(r.mean_value, 6), r.last_value) for r in out] == [
        (1, "DMIC", 3, 1.5, 4.0, 2.333333, 1.5)]


def test_overwrite_preview_counts_each_key_once(spark):
    row = lambda set_id, dec, name="Sul": ("D", "01", set_id, 2020, 1, dec, 0.0, 0.0, 0.0, name)
    new = spark.createDataFrame([row("1", 1.0), row("2", 2.0), row("3", 3.0)], WIDE_SCHEMA)
    stored = spark.createDataFrame([row("1", 9.0), row("1", 1.0), row("2", 2.5), row("4", 4.0), row("4", 4.0)], WIDE_SCHEMA)
    assert [tuple(r) for r in revisions.overwrite_preview(new, stored).collect()] == [("D", 2020, 1, 1, 1, 1)]


def test_jobs_agree_with_the_tables_they_explain(spark, sf_tiny):
    """Dropped readings and those in use add up to all; the preview covers every merged key once."""
    total = ingest.typed_csv_readings(spark, sf_tiny).count() + ingest.typed_api_readings(spark, sf_tiny).count()
    complete = sum(readings.complete_readings(f(spark, sf_tiny)).count() for f in (ingest.typed_csv_readings, ingest.typed_api_readings))
    assert ingest.dropped_readings(spark, sf_tiny).count() == total - complete > 0
    preview = ingest.overwrite_preview(spark, sf_tiny).agg(F.sum(F.col("added") + F.col("changed") + F.col("unchanged"))).first()[0]
    assert preview == ingest.merge_sources(spark, sf_tiny).count()
    assert ingest.revised_readings(spark, sf_tiny).where("readings < 2 or min_value >= max_value").count() == 0
