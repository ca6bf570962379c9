"""Predicted yearly means: ranks, what they may know, and whether they beat repeating the last year."""

from __future__ import annotations

from pyspark.sql import functions as F

from continuum.operators.sets import expected_sets, set_year_means
from continuum.plans import dashboard

YEARLY = "distributor string, indicator string, set_id string, year int, mean_value double"


def test_predictions_beat_last_year_and_rank_every_set(spark, sf_small):
    rows = dashboard.expected_worst_sets(spark, sf_small).toPandas()
    assert set(rows["target_year"]) == {2025, 2026} and rows["expected_mean"].notna().all()
    known = rows[rows["actual_mean"].notna()]
    error = {c: (known[c] - known["actual_mean"]).abs().sum() for c in ("expected_mean", "last_mean")}
    assert error["expected_mean"] < error["last_mean"]
    for _, group in rows.groupby(["distributor", "indicator", "target_year"]):
        ordered = group.assign(worst=-group["expected_mean"]).sort_values(["worst", "set_id"])
        assert list(ordered["expected_rank"]) == list(range(1, len(group) + 1))


def test_later_rows_never_change_a_prediction(spark, sf_tiny):
    yearly = set_year_means(spark.read.parquet(f"{sf_tiny}/published_indices.parquet"))
    changed = yearly.withColumn("mean_value", F.when(F.col("year") >= 2022, F.col("mean_value") * 9 + 5).otherwise(F.col("mean_value")))
    columns = ["distributor", "indicator", "set_id", "expected_rank", "last_mean", "expected_mean"]
    first, second = ({tuple(r) for r in expected_sets(y, [2022]).select(*columns).collect()} for y in (yearly, changed))
    assert first == second and first


def test_sets_with_gaps_single_years_and_ties(spark):
    rows = [("D", "DEC", "1", 2020, 4.0), ("D", "DEC", "2", 2020, 4.0), ("D", "DEC", "3", 2018, 9.0), ("D", "DEC", "4", 2020, None),
            ("D", "DEC", "1", 2022, 7.0)]
    found = expected_sets(spark.createDataFrame(rows, YEARLY), [2021]).orderBy("expected_rank").collect()
    assert [(r.set_id, r.expected_rank, r.expected_mean, r.actual_mean) for r in found] == [("1", 1, 4.0, None), ("2", 2, 4.0, None)]
    assert expected_sets(spark.createDataFrame([], YEARLY), [2021]).count() == 0
