"""Numbering the rows of groups of any size in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from continuum.session import checkpoint_root


def number_rows(rows: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place, from 1, within its group; ``order`` should leave no ties.

    A window over the group would sort a large group in one task.  Here the rows are dealt out in
    ranges of (group, order) and numbered within each range; only the ranges' sizes, a few rows
    per group, are then added up.  The dealt rows are checkpointed, as ranges are drawn anew
    whenever a plan runs again.  Null group values form a group of their own.
    """
    checkpoint_root(rows.sparkSession)
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(ranges, *group, *order) \
        .select("*", F.spark_partition_id().alias("_range"), F.struct(*group).alias("_group")).checkpoint()
    place = F.row_number().over(Window.partitionBy("_range", "_group").orderBy(*order))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("_range", "_group").agg(F.count(F.lit(1)).alias("_size")) \
        .select("_range", "_group", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return dealt.withColumn("_place", place).join(before, ["_range", "_group"]) \
        .select(*rows.columns, (F.col("_place") + F.col("_before")).cast("int").alias(name))
