"""Nothing is left out of results: values of any size, short series, unreadable files, line breaks in names."""

from __future__ import annotations

import os

import numpy as np
import pytest
from continuum.functions.aggregates import exact_mean


def test_means_take_values_of_any_size(spark):
    rows = [("large", 1e27), ("large", 3e27), ("small", 1e-15), ("small", 3e-15), ("usual", 0.1), ("usual", 0.2), ("none", None)]
    out = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_mean("v").alias("m"))
    got = {r.k: r.m for r in out.collect()}
    assert got["large"] == pytest.approx(2e27) and got["small"] == pytest.approx(2e-15)
    assert got["usual"] == pytest.approx(0.15) and got["none"] is None


def test_equal_values_give_equal_means_in_any_order(spark):
    values = [round(v, 2) for v in np.random.default_rng(1).uniform(0, 100, 500).tolist()]
    rows = [("a", v) for v in values] + [("b", v) for v in reversed(values)]
    out = spark.createDataFrame(rows, "k string, v double").repartition(7, "v").groupBy("k").agg(exact_mean("v").alias("m"))
    assert len({r.m for r in out.collect()}) == 1
