"""What-if placement: exact counts against brute force, approximate results within bounds."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from continuum import tables
from continuum.operators import indicators, sets, whatif


def test_count_below_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(3)
    # Made-up history: one key holds most values, with many ties.
    hist = [("hot", "DEC", float(rng.randint(0, 400)) / 4) for _ in range(6000)]
    hist += [("cold", "DEC", float(rng.randint(0, 40))) for _ in range(50)]
    probes = [(i, k, "DEC", float(rng.randint(-5, 110))) for i, k in enumerate(["hot"] * 40 + ["cold"] * 10 + ["none"] * 3)]
    h = spark.createDataFrame(hist, "distributor string, indicator string, value double")
    p = spark.createDataFrame(probes, "scenario_id long, distributor string, indicator string, candidate double")
    got = {r.scenario_id: r.below for r in whatif.count_below(
        h, p, ["distributor", "indicator"], "candidate", "scenario_id").collect()}
    for sid, key, _, c in probes:
        want = sum(1 for k, _, v in hist if k == key and v < c)
        assert got.get(sid, 0) == want


def test_approx_percentile_within_bounds(spark, sf_small):
    stored = tables.read_published(spark, sf_small)
    scen = tables.read_scenarios(spark, sf_small)
    exact = {r.scenario_id: r.pct_below for r in whatif.scenario_percentile(stored, scen).collect()}
    approx = whatif.approx_scenario_percentile(stored, scen).collect()
    hist = {}
    for r in whatif.history_values(stored).collect():
        hist.setdefault((r.distributor, r.indicator), []).append(r.value)
    assert len(approx) == len(exact)
    for r in approx:
        values = hist.get((r.distributor, r.indicator), [])
        if r.candidate is None or not values:
            assert r.pct_below is None and exact[r.scenario_id] is None
            continue
        n = len(values)
        e = sum(1 for v in values if v < r.candidate)
        t = sum(1 for v in values if v == r.candidate)
        c = r.pct_below * n / 100
        assert e - math.ceil(n / 100) - 1e-6 <= c <= e + t + math.ceil(n / 100) + 1e-6
        assert 0 <= r.pct_below <= 100


def test_approx_percentile_is_monotone(spark, sf_small):
    stored = tables.read_published(spark, sf_small)
    grid = spark.createDataFrame([(i, "TAUMIRA-D", "DEC", i / 10) for i in range(0, 60)],
                                 "scenario_id long, distributor string, indicator string, candidate double")
    pct = [r.pct_below for r in whatif.approx_scenario_percentile(stored, grid).orderBy("candidate").collect()]
    assert pct == sorted(pct)


def test_history_quantiles_are_history_values_near_their_rank(spark, sf_small):
    stored = tables.read_published(spark, sf_small)
    hist = {}
    for r in whatif.history_values(stored).collect():
        hist.setdefault((r.distributor, r.indicator), []).append(r.value)
    for r in whatif.history_quantiles_approx(stored).collect():
        values = sorted(hist[(r.distributor, r.indicator)])
        n = len(values)
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, "quantile must be a history value"
        assert min(abs(k - target) for k in ranks) <= math.ceil(n / 100)


def test_approx_distinct_sets(spark, sf_small):
    stored = tables.read_published(spark, sf_small)
    exact = {(r.distributor, r.year): r.n for r in
             stored.groupBy("distributor", "year").agg(F.count_distinct("set_id").alias("n")).collect()}
    for r in sets.approx_distinct_sets(stored).collect():
        want = exact[(r.distributor, r.year)]
        if want <= 100:
            assert r.sets == want
        else:
            assert abs(r.sets - want) <= 0.05 * want


def test_mean_position_is_between_zero_and_hundred(spark, sf_small):
    stored = tables.read_published(spark, sf_small)
    rows = whatif.mean_position(stored, indicators.historical_mean(stored)).collect()
    assert rows and all(0 <= r.pct_below <= 100 for r in rows)


def test_approx_distinct_sets_on_large_groups(spark):
    # Made-up stored rows: groups of 50, 150 and 6000 distinct set ids, with repeats.
    from continuum.config import WIDE_SCHEMA
    sizes = {"A": 50, "B": 150, "C": 6000}
    rows = spark.range(0, 6000 * 3).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'A' WHEN id % 3 = 1 THEN 'B' ELSE 'C' END AS distributor",
        "'00000000000001' AS tax_id",
        "CAST(id % CASE WHEN id % 3 = 0 THEN 50 WHEN id % 3 = 1 THEN 150 ELSE 6000 END AS STRING) AS set_id",
        "2020 AS year", "1 AS month", "0.0 AS DEC", "0.0 AS FEC", "0.0 AS DIC", "0.0 AS FIC", "'n' AS set_name",
    )
    stored = rows.select(*[F.col(f.name).cast(f.dataType) for f in WIDE_SCHEMA.fields])
    got = {r.distributor: r.sets for r in sets.approx_distinct_sets(stored).collect()}
    exact = {r.distributor: r.n for r in stored.groupBy("distributor")
             .agg(F.count_distinct("set_id").alias("n")).collect()}
    assert got["A"] == exact["A"] and got["B"] == exact["B"]
    assert abs(got["C"] - exact["C"]) <= 0.05 * exact["C"]
    assert set(sizes) == set(got)
