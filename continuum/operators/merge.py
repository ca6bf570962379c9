"""Reconciling the CSV and API wide rows, and merging new rows into a stored table.

The API wins over the CSV for a key (distributor, set, year, month) by whole row, and
within one source the highest tax id (as text) wins.  Both choices are made by one
``max`` over a struct that leads with (source rank, tax id): a plain aggregate with
map-side partial aggregation, deterministic whatever the file or page order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from continuum.config import CORE_INDICATORS, WIDE_COLUMNS, WIDE_KEY
from continuum.functions.aggregates import exact_mean
from continuum.operators.readings import complete_readings

_VALUE_COLUMNS = ["tax_id", *CORE_INDICATORS, "set_name"]


def pick_winners(candidates: DataFrame, rank_col: str = "_rank") -> DataFrame:
    """One row per wide key: the candidate with the highest (rank, tax_id)."""
    best = candidates.groupBy(*WIDE_KEY).agg(F.max(F.struct(rank_col, *_VALUE_COLUMNS)).alias("w"))
    return best.select(*WIDE_KEY, *[F.col(f"w.{c}").alias(c) for c in _VALUE_COLUMNS]).select(*WIDE_COLUMNS)


def merge_sources(csv_wide: DataFrame, api_wide: DataFrame) -> DataFrame:
    """One row per (distributor, set_id, year, month); API rows beat CSV rows, then the highest tax id."""
    candidates = csv_wide.select(*WIDE_COLUMNS, F.lit(0).alias("_rank")).unionByName(
        api_wide.select(*WIDE_COLUMNS, F.lit(1).alias("_rank"))
    )
    return pick_winners(candidates)


def upsert(stored: DataFrame, incoming_wide: DataFrame) -> DataFrame:
    """Stored rows whose key has no incoming row (repeats kept) plus one incoming row per key.

    Incoming rows are first reduced to one per key (highest tax id); applying the same
    upsert twice gives the same table.  The anti join on the key lets adaptive execution
    split a skewed distributor's partitions.
    """
    incoming = pick_winners(incoming_wide.select(*WIDE_COLUMNS, F.lit(0).alias("_rank")))
    kept = stored.join(incoming.select(*WIDE_KEY), WIDE_KEY, "left_anti")
    return kept.select(*WIDE_COLUMNS).unionByName(incoming)


def source_overlap_report(csv_wide: DataFrame, api_wide: DataFrame) -> DataFrame:
    """Per (distributor, year): keys only in the CSV, only in the API, in both, and replaced.

    A key is replaced when the API's winning row differs in some core indicator from
    every CSV row of the key.
    """
    vals = CORE_INDICATORS
    csv_keys = csv_wide.select(*WIDE_KEY).distinct().withColumn("in_csv", F.lit(True))
    api_win = pick_winners(api_wide.select(*WIDE_COLUMNS, F.lit(0).alias("_rank"))).select(*WIDE_KEY, *vals)
    equal_rows = csv_wide.select(*WIDE_KEY, *vals).join(api_win, [*WIDE_KEY, *vals], "left_semi") \
        .select(*WIDE_KEY).distinct().withColumn("same", F.lit(True))
    keys = (
        csv_keys.join(api_win.select(*WIDE_KEY).withColumn("in_api", F.lit(True)), WIDE_KEY, "full_outer")
        .join(equal_rows, WIDE_KEY, "left")
    )
    in_csv = F.coalesce(F.col("in_csv"), F.lit(False))
    in_api = F.coalesce(F.col("in_api"), F.lit(False))
    same = F.coalesce(F.col("same"), F.lit(False))
    return keys.groupBy("distributor", "year").agg(
        F.count_if(in_csv & ~in_api).alias("csv_only"),
        F.count_if(in_api & ~in_csv).alias("api_only"),
        F.count_if(in_csv & in_api).alias("both"),
        F.count_if(in_csv & in_api & ~same).alias("replaced"),
    )


def tax_id_conflicts(wide: DataFrame, source: str) -> DataFrame:
    """Keys of one source reported under more than one tax id; the highest one is kept by the merge."""
    ids = wide.select(*WIDE_KEY, "tax_id").distinct()
    grouped = ids.groupBy(*WIDE_KEY).agg(
        F.array_sort(F.collect_list("tax_id")).alias("tax_ids"), F.max("tax_id").alias("kept_tax_id")
    )
    return grouped.where(F.size("tax_ids") > 1).select(
        F.lit(source).alias("source"), "distributor", "set_id", "year", "month", "tax_ids", "kept_tax_id"
    )



def with_source(merged: DataFrame, api_wide: DataFrame) -> DataFrame:
    """Merged rows with the ``source`` that won each: 'api' for every key that the API has, else 'csv'."""
    keys = api_wide.select(*WIDE_KEY).distinct().withColumn("_api", F.lit(True))
    return merged.join(keys, WIDE_KEY, "left").withColumn("source", F.when(F.col("_api"), "api").otherwise("csv")).drop("_api")


def label_means(readings: dict[str, DataFrame], wanted: Column) -> DataFrame:
    """Mean per source, key, tax id and label of the complete readings whose label is ``wanted``; only labels reported."""
    parts = [complete_readings(typed).where(wanted).groupBy(*WIDE_KEY, "tax_id", "indicator").agg(exact_mean("value").alias("value"))
             .withColumn("source", F.lit(source)) for source, typed in readings.items()]
    return reduce(DataFrame.unionByName, parts)


def extra_indicators(merged: DataFrame, api_wide: DataFrame, readings: dict[str, DataFrame]) -> DataFrame:
    """Mean of each reported label beyond the core four, from the source and tax id that won each merged row.

    ``readings`` holds the typed readings of 'csv' and 'api'.  The labels are those found in the
    data, compared exactly; a label that the winning source never reported has no row.
    """
    won = with_source(merged, api_wide).select(*WIDE_KEY, "tax_id", "source", "set_name")
    return label_means(readings, ~F.col("indicator").isin(CORE_INDICATORS)).join(won, [*WIDE_KEY, "tax_id", "source"]).select(
        "distributor", "tax_id", "set_id", "set_name", "year", "month", "indicator", "source", "value")


def values_lost_to_api(csv_wide: DataFrame, api_wide: DataFrame, readings: dict[str, DataFrame]) -> DataFrame:
    """Reported CSV values that differ from those of the API row that replaces them.

    ``api_reported`` is false where the API never reported the indicator, so that its stored zero
    stands for a lost value and not for a correction.
    """
    best = {s: pick_winners(wide.select(*WIDE_COLUMNS, F.lit(0).alias("_rank"))) for s, wide in (("csv", csv_wide), ("api", api_wide))}
    reported = label_means(readings, F.col("indicator").isin(CORE_INDICATORS))

    def of(source: str) -> DataFrame:
        return reported.where(F.col("source") == source).join(best[source].select(*WIDE_KEY, "tax_id"), [*WIDE_KEY, "tax_id"], "left_semi")

    stored = best["api"].unpivot(WIDE_KEY, CORE_INDICATORS, "indicator", "api_value")
    found = of("csv").select(*WIDE_KEY, "indicator", F.col("value").alias("csv_value")).join(stored, [*WIDE_KEY, "indicator"])
    flags = of("api").select(*WIDE_KEY, "indicator", F.lit(True).alias("api_reported"))
    return found.where(F.abs(F.col("csv_value") - F.col("api_value")) >= 0.000001).join(flags, [*WIDE_KEY, "indicator"], "left").select(
        *WIDE_KEY, "indicator", "csv_value", "api_value", F.coalesce("api_reported", F.lit(False)).alias("api_reported"))
