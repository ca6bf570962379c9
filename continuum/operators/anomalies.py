"""Baseline statistics and z-score anomalies of monthly values against their set's history.

The baseline of a (distributor, indicator, set_id) is its all-years mean and sample
standard deviation, the scored year included.  It is computed as a partial aggregate
and joined back on the set key (instead of a window over the whole set), so adaptive
execution can split a skewed key on the large side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from continuum.config import ANOMALY_THRESHOLD, ZSCORE_EPSILON
from continuum.functions.aggregates import exact_mean
from continuum.operators.indicators import long_values

SET_KEY = ["distributor", "indicator", "set_id"]


def baseline_stats(stored: DataFrame) -> DataFrame:
    """n_values, hist_mean (0.0 when none) and hist_std (sample; 0.0 below two values) per set."""
    values = long_values(stored, ["distributor", "set_id"])
    stats = values.groupBy(*SET_KEY).agg(
        F.count("value").alias("n_values"), exact_mean("value").alias("mean"), F.stddev_samp("value").alias("std")
    )
    return stats.select(
        *SET_KEY, "n_values",
        F.coalesce(F.col("mean"), F.lit(0.0)).alias("hist_mean"),
        F.when(F.col("n_values") >= 2, F.coalesce(F.col("std"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("hist_std"),
    )


def zscore_rows(stored: DataFrame, epsilon: float = ZSCORE_EPSILON, baseline: DataFrame | None = None) -> DataFrame:
    """Every non-null stored value with its set's mean and ``(value - mean) / (std + epsilon)``.

    ``baseline`` takes the result of ``baseline_stats`` where a job has it already.
    """
    values = long_values(stored, ["distributor", "set_id", "set_name", "year", "month"]) \
        .where(F.col("value").isNotNull())
    scored = values.join(baseline_stats(stored) if baseline is None else baseline, SET_KEY)
    return scored.select(
        "distributor", "indicator", "set_id", "set_name", "year", "month", "value", "hist_mean",
        ((F.col("value") - F.col("hist_mean")) / (F.col("hist_std") + F.lit(epsilon))).alias("z_score"),
    )


def anomaly_report(scored: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Scored rows whose absolute z-score is strictly above the threshold (both tails)."""
    return scored.where(F.abs(F.col("z_score")) > threshold)


def anomaly_counts(scored: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Per (distributor, indicator, year) with scored rows: anomalies, and how many are high or low."""
    flagged = F.abs(F.col("z_score")) > threshold
    return scored.groupBy("distributor", "indicator", "year").agg(
        F.count_if(flagged).alias("anomalies"),
        F.count_if(flagged & (F.col("z_score") > 0)).alias("high"),
        F.count_if(flagged & (F.col("z_score") < 0)).alias("low"),
    )
