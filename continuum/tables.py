"""Locating the input tables of a folder.

A tables folder holds one Parquet dataset per table (``<folder>/<name>.parquet``):
``csv_lines`` (raw lines of the extract files), ``api_pages`` (logged API fetches),
``published_indices`` (the stored wide table) and ``scenarios`` (what-if candidates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from continuum.config import API_PAGES_SCHEMA, CSV_LINES_SCHEMA, SCENARIO_SCHEMA, WIDE_COLUMNS, WIDE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark.read.parquet(table_path(tables_dir, "csv_lines")), CSV_LINES_SCHEMA)


def read_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark.read.parquet(table_path(tables_dir, "api_pages")), API_PAGES_SCHEMA)


def read_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored wide table as written by an earlier run (read as plain files)."""
    return _typed(spark.read.parquet(table_path(tables_dir, "published_indices")), WIDE_SCHEMA).select(*WIDE_COLUMNS)


def read_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark.read.parquet(table_path(tables_dir, "scenarios")), SCENARIO_SCHEMA)


def spark_read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A landing folder of lines-table Parquet files."""
    return _typed(spark.read.schema(CSV_LINES_SCHEMA).parquet(folder), CSV_LINES_SCHEMA)
