"""Distributor-level indicator analyses: availability, KPIs, trends and rankings.

All analyses start from the long form of the stored table, ``(keys..., indicator,
value)``, produced by ``unpivot`` (a narrow ``Expand``).  Every stored row counts,
repeats included; aggregates skip null values and keep zeros.  Aggregations group by
(distributor, indicator[, year]) with map-side partial aggregation, so a hot
distributor is reduced on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from continuum.config import CORE_INDICATORS
from continuum.functions.aggregates import exact_mean
from continuum.functions.formatting import two_decimals
from continuum.functions.text import unicode_trim


def long_values(stored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Unpivot the four indicator columns into ``(keep..., indicator, value)``."""
    keep = keep or ["distributor", "tax_id", "set_id", "set_name", "year", "month"]
    return stored.unpivot(keep, CORE_INDICATORS, "indicator", "value")


def available_indicators(stored: DataFrame) -> DataFrame:
    """(distributor, indicator) whose sum over all stored rows is above 0."""
    sums = stored.groupBy("distributor").agg(*[F.sum(c).alias(c) for c in CORE_INDICATORS])
    return sums.unpivot(["distributor"], CORE_INDICATORS, "indicator", "total") \
        .where(F.col("total") > 0).select("distributor", "indicator")


def available_years(stored: DataFrame) -> DataFrame:
    """Distinct (distributor, year) of the stored table."""
    return stored.select("distributor", "year").distinct()


def list_distributors(stored: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty distributor names (case and accents kept)."""
    name = unicode_trim(F.col("distributor"))
    return stored.select(name.alias("distributor")).where(F.length("distributor") > 0).distinct()


def kpi_summary(stored: DataFrame) -> DataFrame:
    """Per (distributor, indicator, year): mean, maximum, and smallest positive value (0.0 when none)."""
    values = long_values(stored, ["distributor", "year"])
    return values.groupBy("distributor", "indicator", "year").agg(
        exact_mean("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        F.coalesce(F.min(F.when(F.col("value") > 0, F.col("value"))), F.lit(0.0)).alias("best_value"),
    )


def kpi_text(kpis: DataFrame) -> DataFrame:
    """The KPI figures as two-decimal text (exact binary value rounded half to even)."""
    return kpis.select(
        "distributor", "indicator", "year",
        two_decimals(F.col("mean_value")).alias("mean_text"),
        two_decimals(F.col("max_value")).alias("max_text"),
        two_decimals(F.col("best_value")).alias("best_text"),
    )


def kpi_page(stored: DataFrame) -> DataFrame:
    """KPI figures and their text for the indicators each distributor actually reports."""
    kpis = kpi_summary(stored).join(available_indicators(stored), ["distributor", "indicator"], "left_semi")
    return kpis.select(
        "distributor", "indicator", "year", "mean_value", "max_value", "best_value",
        two_decimals(F.col("mean_value")).alias("mean_text"),
        two_decimals(F.col("max_value")).alias("max_text"),
        two_decimals(F.col("best_value")).alias("best_text"),
    )


def annual_trend(stored: DataFrame) -> DataFrame:
    """Mean per (distributor, indicator, year) over all sets, zeros included."""
    values = long_values(stored, ["distributor", "year"])
    return values.groupBy("distributor", "indicator", "year").agg(exact_mean("value").alias("mean_value"))


def historical_mean(stored: DataFrame) -> DataFrame:
    """All-history mean and count of non-null values per (distributor, indicator)."""
    values = long_values(stored, ["distributor"])
    return values.groupBy("distributor", "indicator").agg(
        exact_mean("value").alias("mean_value"), F.count("value").alias("n_values")
    )


def rank_distributors(trend: DataFrame) -> DataFrame:
    """Distributors ranked per (indicator, year) by yearly mean, worst first; ties by name."""
    w = Window.partitionBy("indicator", "year").orderBy(F.desc("mean_value"), F.asc("distributor"))
    return trend.where(F.col("mean_value").isNotNull()).select(
        "indicator", "year", F.row_number().over(w).cast("int").alias("rank"), "distributor", "mean_value"
    )
