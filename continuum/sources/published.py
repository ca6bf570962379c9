"""Reading the stored wide table.

The table is stored partitioned by year, then distributor.  Loading one distributor's
history filters on the partition column, so Spark lists and reads only that
distributor's folders (``PartitionFilters`` in the plan); the explicit schema keeps
partition text such as '045' as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from continuum.config import WIDE_COLUMNS, WIDE_SCHEMA
from continuum.functions.dates import month_start


def load_distributor_history(spark: SparkSession, table_path: str, distributor: str) -> DataFrame:
    """All stored rows of one distributor (matched exactly), all years, with ``month_start``."""
    rows = spark.read.schema(WIDE_SCHEMA).parquet(table_path).where(F.col("distributor") == F.lit(distributor))
    return rows.select(*WIDE_COLUMNS, month_start(F.col("year"), F.col("month")).alias("month_start"))
