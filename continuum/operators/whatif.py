"""What-if placement of candidate values against a distributor's history.

``pct_below`` is 100 times the share of history values strictly below a candidate.

Exact placement (``count_below``) never pairs candidates with history rows.  History
values are first reduced to distinct (key, value, weight) rows, then merged with the
candidates into one range-partitioned, sorted stream: a running sum of weights gives
each candidate its count of smaller values.  The running sum is computed inside each
range partition and then offset by the totals of the preceding partitions of the same
key, so one hot distributor is spread over many tasks instead of one window.  The
range-partitioned stream is checkpointed so that both uses see the same partitions.

Approximate placement uses mergeable ``percentile_approx`` sketches: one array of
quantiles per key, joined to the candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from continuum.operators.indicators import long_values
from continuum.session import checkpoint_root

KEY = ["distributor", "indicator"]


def history_values(stored: DataFrame) -> DataFrame:
    """Non-null values of each (distributor, indicator), all years and sets, repeats included."""
    return long_values(stored, ["distributor"]).where(F.col("value").isNotNull()).select(*KEY, "value")


def count_below(history: DataFrame, probes: DataFrame, keys: list[str], probe_value: str, probe_id: str) -> DataFrame:
    """``(probe_id, below)``: history values of the probe's key strictly below its value.

    ``history`` has ``keys + [value]`` (non-null); ``probes`` has ``keys``, ``probe_value``
    (non-null) and a unique ``probe_id``.  Probes whose key has no history get 0.
    """
    spark = history.sparkSession
    checkpoint_root(spark)
    id_type = probes.schema[probe_id].dataType
    weights = history.groupBy(*keys, F.col("value").alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    # At equal values probes (tag 0) sort before history (tag 1), so ties are not counted.
    events = weights.select(*keys, "_v", F.lit(1).alias("_tag"), "_w", F.lit(None).cast(id_type).alias("_id")) \
        .unionByName(probes.select(
            *keys, F.col(probe_value).cast("double").alias("_v"), F.lit(0).alias("_tag"),
            F.lit(0).cast("long").alias("_w"), F.col(probe_id).alias("_id"),
        ))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = events.repartitionByRange(n_parts, *keys, "_v", "_tag") \
        .withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_part", *keys).orderBy("_v", "_tag") \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    totals = ranged.groupBy("_part", *keys).agg(F.sum("_w").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    placed = local.where(F.col("_tag") == 0).join(offsets.select("_part", *keys, "_offset"), ["_part", *keys])
    return placed.select(F.col("_id").alias(probe_id), (F.col("_local") + F.col("_offset")).alias("below"))


def history_sizes(history: DataFrame, keys: list[str]) -> DataFrame:
    return history.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_history"))


def scenario_percentile(stored: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every scenario with ``pct_below``; null when the candidate is null or the history is empty."""
    history = history_values(stored)
    probes = scenarios.where(F.col("candidate").isNotNull())
    below = count_below(history, probes, KEY, "candidate", "scenario_id")
    sizes = history_sizes(history, KEY)
    joined = scenarios.join(sizes, KEY, "left").join(below, "scenario_id", "left")
    pct = F.when(
        F.col("candidate").isNotNull() & (F.coalesce(F.col("n_history"), F.lit(0)) > 0),
        F.lit(100.0) * F.col("below") / F.col("n_history"),
    )
    return joined.select("scenario_id", "distributor", "indicator", "candidate", pct.alias("pct_below"))


def mean_position(stored: DataFrame, means: DataFrame) -> DataFrame:
    """Where each (distributor, indicator) historical mean falls within its own history."""
    history = history_values(stored)
    probes = means.where(F.col("mean_value").isNotNull()).withColumn("_probe", F.struct(*KEY))
    below = count_below(history, probes, KEY, "mean_value", "_probe")
    sizes = history_sizes(history, KEY)
    joined = probes.join(below, "_probe").join(sizes, KEY)
    return joined.select(
        *KEY, "mean_value", (F.lit(100.0) * F.col("below") / F.col("n_history")).alias("pct_below")
    )


def history_quantiles_approx(stored: DataFrame, probabilities=(0.1, 0.25, 0.5, 0.75, 0.9),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per (distributor, indicator); each value is one of the history's values."""
    history = history_values(stored)
    qs = history.groupBy(*KEY).agg(
        F.percentile_approx("value", list(probabilities), accuracy).alias("qs")
    )
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return qs.select(*KEY, F.inline(F.arrays_zip(ps.alias("p"), F.col("qs").alias("value")))) \
        .select(*KEY, F.col("p").cast("double").alias("p"), F.col("value").alias("value"))


def approx_scenario_percentile(stored: DataFrame, scenarios: DataFrame, grid: int = 200,
                               accuracy: int = 10000) -> DataFrame:
    """``pct_below`` from a per-key quantile sketch; within about 0.26 percentage points plus ties.

    With ``m`` grid quantiles strictly below the candidate, the count of smaller values
    lies between the ranks of quantiles ``m-1`` and ``m``; the midpoint is used, so the
    result never decreases as the candidate grows.
    """
    history = history_values(stored)
    probs = [j / grid for j in range(grid + 1)]
    sketch = history.groupBy(*KEY).agg(
        F.percentile_approx("value", probs, accuracy).alias("qs"), F.count(F.lit(1)).alias("n_history")
    )
    joined = scenarios.join(sketch, KEY, "left")
    x = F.col("candidate")
    m = F.size(F.filter("qs", lambda q: q < x))
    n = F.col("n_history")
    count = F.when(m == 0, F.lit(0.0)).when(m == grid + 1, n.cast("double")) \
        .otherwise(F.round((m - F.lit(0.5)) * n / F.lit(grid)))
    pct = F.when(x.isNotNull() & n.isNotNull() & (n > 0), F.lit(100.0) * count / n)
    return joined.select("scenario_id", "distributor", "indicator", "candidate", pct.alias("pct_below"))
