"""Set-level analyses: yearly means, rankings, extremes and histories.

Full rankings are numbered in ranges of the sorted set means (``operators/numbering.py``), so
that one distributor's year may spread over many tasks.  Top-k rankings use
``row_number() <= k`` which Spark plans as a ``WindowGroupLimit`` that keeps only k rows
per group before the shuffle.  Extremes use one ``min`` over a struct instead of a
window, so they are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from continuum.config import TOP_K
from continuum.functions.aggregates import EXACT_DECIMAL, exact_mean
from continuum.functions.dates import month_start, months_apart
from continuum.operators.indicators import long_values
from continuum.operators.numbering import number_rows

GROUP = ["distributor", "indicator", "year"]
#: Years whose mean tells what is usual for a set; levels drift, so that older ones mislead.
USUAL_YEARS = 3
#: Shares of the last year in a prediction from which the best is chosen.
LAST_YEAR_SHARES = [0.0, 0.2, 0.4, 0.6, 0.8]


def set_means(stored: DataFrame, with_counts: bool = False) -> DataFrame:
    """Mean per (distributor, indicator, year, set_id, set_name); a set with two names gives two rows."""
    values = long_values(stored, ["distributor", "year", "set_id", "set_name"])
    aggs = [exact_mean("value").alias("mean_value")]
    if with_counts:
        aggs.append(F.count("value").alias("n_values"))
    return values.groupBy(*GROUP, "set_id", "set_name").agg(*aggs)


WORST_FIRST = [F.desc, F.asc, F.asc]
BEST_FIRST = [F.asc, F.asc, F.asc]


def _order(directions: list) -> list[Column]:
    return [direction(c) for direction, c in zip(directions, ("mean_value", "set_id", "set_name"), strict=True)]


def _worst_first() -> Window:
    return Window.partitionBy(*GROUP).orderBy(*_order(WORST_FIRST))


def _best_first() -> Window:
    return Window.partitionBy(*GROUP).orderBy(*_order(BEST_FIRST))


def rank_sets(means: DataFrame) -> DataFrame:
    """Full ranking worst to best (mean descending, ties by set_id then set_name)."""
    ranked = number_rows(means.where(F.col("mean_value").isNotNull()), GROUP, _order(WORST_FIRST), "rank_worst")
    return ranked.select(*GROUP, "rank_worst", "set_id", "set_name", "mean_value")


def top_worst_sets(means: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest yearly means per (distributor, indicator, year)."""
    ranked = means.where(F.col("mean_value").isNotNull()).withColumn(
        "rank_worst", F.row_number().over(_worst_first()).cast("int")
    )
    return ranked.where(F.col("rank_worst") <= k).select(*GROUP, "rank_worst", "set_id", "set_name", "mean_value")


def top_best_sets(means: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k lowest yearly means per (distributor, indicator, year), zeros included."""
    ranked = means.where(F.col("mean_value").isNotNull()).withColumn(
        "rank_best", F.row_number().over(_best_first()).cast("int")
    )
    return ranked.where(F.col("rank_best") <= k).select(*GROUP, "rank_best", "set_id", "set_name", "mean_value")


def extreme_sets(means: DataFrame) -> DataFrame:
    """The worst and best set of every (distributor, indicator, year), with the ranking's tie rules."""
    valid = means.where(F.col("mean_value").isNotNull())
    picked = valid.groupBy(*GROUP).agg(
        F.min(F.struct((-F.col("mean_value")).alias("k"), "set_id", "set_name")).alias("worst"),
        F.min(F.struct(F.col("mean_value").alias("k"), "set_id", "set_name")).alias("best"),
    )
    return picked.select(
        *GROUP,
        F.col("worst.set_id").alias("worst_set_id"), F.col("worst.set_name").alias("worst_set_name"),
        F.col("best.set_id").alias("best_set_id"), F.col("best.set_name").alias("best_set_name"),
    )


def set_year_means(stored: DataFrame) -> DataFrame:
    """Mean of the non-null values per (distributor, indicator, set_id, year), any name."""
    values = long_values(stored, ["distributor", "year", "set_id"])
    return values.groupBy("distributor", "indicator", "set_id", "year").agg(exact_mean("value").alias("mean_value"))


def set_history(stored: DataFrame, extremes: DataFrame, side: str) -> DataFrame:
    """Mean per year over the whole history of each year's worst (or best) set.

    The stored rows are aggregated to (set, year) means before the join, so the join
    input is one row per set-year instead of every stored row.
    """
    picked = extremes.select(
        "distributor", "indicator", F.col("year").alias("selected_year"), F.col(f"{side}_set_id").alias("set_id")
    )
    joined = picked.join(set_year_means(stored), ["distributor", "indicator", "set_id"])
    return joined.select("distributor", "indicator", "selected_year", "set_id", "year", "mean_value")


def repeat_worst_sets(worst: DataFrame, min_years: int = 3) -> DataFrame:
    """Sets among the worst in at least ``min_years`` distinct years, under any name."""
    per_set = worst.select("distributor", "indicator", "set_id", "year").distinct() \
        .groupBy("distributor", "indicator", "set_id").agg(
            F.count(F.lit(1)).cast("int").alias("years_in_worst"),
            F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        )
    return per_set.where(F.col("years_in_worst") >= min_years)


def set_scorecard(means_with_counts: DataFrame, anomaly_rows: DataFrame) -> DataFrame:
    """One row per ranked set-year: mean, both ranks, value count and anomaly count.

    Ties keep the same order in both rankings, so neither follows from the other and each is
    numbered by itself; the anomaly counts are aggregated before they are joined.
    """
    valid = means_with_counts.where(F.col("mean_value").isNotNull())
    ranked = number_rows(number_rows(valid, GROUP, _order(WORST_FIRST), "rank_worst"), GROUP, _order(BEST_FIRST), "rank_best")
    counts = anomaly_rows.groupBy(*GROUP, "set_id", "set_name").agg(F.count(F.lit(1)).alias("anomalies"))
    joined = ranked.join(counts, [*GROUP, "set_id", "set_name"], "left")
    return joined.select(
        *GROUP, "set_id", "set_name", "mean_value", "rank_worst", "rank_best", "n_values",
        F.coalesce(F.col("anomalies"), F.lit(0)).cast("long").alias("anomalies"),
    )


def set_coverage(stored: DataFrame) -> DataFrame:
    """Per (distributor, set_id): reporting span, months present, stored rows and distinct names."""
    ms = month_start(F.col("year"), F.col("month"))
    per_set = stored.withColumn("ms", ms).groupBy("distributor", "set_id").agg(
        F.min("ms").alias("first_month"),
        F.max("ms").alias("last_month"),
        F.count_distinct("ms").cast("int").alias("reported_months"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("set_name").cast("int").alias("names"),
    )
    return per_set.select(
        "distributor", "set_id", "first_month", "last_month",
        (months_apart(F.col("last_month"), F.col("first_month")) + 1).cast("int").alias("span_months"),
        "reported_months", "rows", "names",
    )


def approx_distinct_sets(stored: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimated distinct set ids per (distributor, year) from mergeable HLL sketches.

    Small groups stay in the sketch's exact list mode, so counts up to a few hundred are
    exact; large groups get the HLL estimate (about 0.6% relative error).
    """
    return stored.groupBy("distributor", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("set_id", lg_config_k)).cast("long").alias("sets")
    )


def expected_sets(yearly: DataFrame, target_years: list[int]) -> DataFrame:
    """Predict each set's mean in the target years and rank the sets by it, worst first.

    Takes the rows of ``set_year_means``.  A prediction lies between a set's last yearly mean and
    the mean of its last ``USUAL_YEARS`` years on record.  How far it leans to either is learned per indicator from
    the years before the target: the share that would have predicted those best.  Sets without a
    mean in the year before the target are left out.
    """
    keys = ["distributor", "indicator", "set_id"]
    in_order = Window.partitionBy(*keys).orderBy("year")
    next_year = F.struct(F.lead("year").over(in_order).alias("year"), F.lead("mean_value").over(in_order).alias("mean"))
    steps = yearly.where(F.col("mean_value").isNotNull()).select(
        *keys, (F.col("year") + 1).alias("target_year"), F.col("mean_value").alias("last_mean"),
        F.avg("mean_value").over(in_order.rowsBetween(1 - USUAL_YEARS, Window.currentRow)).alias("usual_mean"),
        next_year.alias("next")).withColumn("actual_mean", F.when(F.col("next.year") == F.col("target_year"), F.col("next.mean")))

    def blend(share: Column | float) -> Column:
        return F.col("last_mean") * share + F.col("usual_mean") * (1 - share)

    errors = steps.where(F.col("actual_mean").isNotNull()).groupBy("indicator", F.col("target_year").alias("known_year")).agg(
        *[F.sum(F.abs(blend(F.lit(s)) - F.col("actual_mean")).cast(EXACT_DECIMAL)).alias(f"error_{i}") for i, s in enumerate(LAST_YEAR_SHARES)])
    targets = steps.sparkSession.createDataFrame([(y,) for y in target_years], "target_year int")
    shares = errors.join(targets, F.col("known_year") < F.col("target_year")).groupBy("indicator", "target_year").agg(
        F.array_min(F.array(*[F.struct(F.sum(f"error_{i}").alias("error"), F.lit(s).alias("share"))
                              for i, s in enumerate(LAST_YEAR_SHARES)])).alias("best"))
    predicted = steps.join(targets, "target_year").join(shares, ["indicator", "target_year"], "left") \
        .withColumn("expected_mean", blend(F.coalesce(F.col("best.share"), F.lit(0.5))))
    columns = ["distributor", "indicator", "target_year", "set_id", "last_mean", "expected_mean", "actual_mean"]
    ranked = number_rows(predicted.select(*columns), ["distributor", "indicator", "target_year"],
                         [F.desc("expected_mean"), F.asc("set_id")], "expected_rank")
    return ranked.select(*columns[:3], "expected_rank", *columns[3:])
