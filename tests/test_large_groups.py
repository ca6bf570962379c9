"""Rankings, wide rows and conflicting keys on rows made up for the case."""

from __future__ import annotations

import random

from continuum.config import WIDE_SCHEMA
from continuum.operators import merge, readings, sets
from continuum.sources.csv_lines import parse_csv_lines


def test_full_ranking_of_one_large_group(spark):
    """One distributor's year holds nearly all sets, with many ties; a null distributor ranks on its own."""
    rng = random.Random(5)
    rows = [("A", "DEC", 2020, f"s{i:04}", rng.choice("xy"), float(rng.randrange(40)), 1) for i in range(3000)]
    rows += [("B", "DEC", 2020, "s1", "x", 1.0, 1), (None, "DEC", 2020, "s1", "x", 2.0, 1), (None, "DEC", 2020, "s2", "x", 2.0, 1)]
    means = spark.createDataFrame(rows, "distributor string, indicator string, year int, set_id string, set_name string, mean_value double, n_values long")
    expected = {}
    for column, sign in (("rank_worst", -1), ("rank_best", 1)):
        for name in ("A", "B", None):
            group = sorted((r for r in rows if r[0] == name), key=lambda r: (sign * r[5], r[3], r[4]))
            expected |= {(column, name, r[3]): place for place, r in enumerate(group, 1)}
    worst = sets.rank_sets(means).collect()
    assert {("rank_worst", r.distributor, r.set_id): r.rank_worst for r in worst} == {k: v for k, v in expected.items() if k[0] == "rank_worst"}
    card = sets.set_scorecard(means, means.limit(0)).collect()
    assert {(c, r.distributor, r.set_id): r[c] for r in card for c in ("rank_worst", "rank_best") if r.distributor} == {k: v for k, v in expected.items() if k[1]}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_are_hashed_and_filters_reach_their_sums(spark, sf_tiny):
    lines = spark.read.parquet(f"{sf_tiny}/csv_lines.parquet")
    typed = readings.typed_readings_with_flags(parse_csv_lines(lines), readings.CSV_ORDER)
    plan = _plan(readings.reading_sums(typed))
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    wide = readings.standardize(typed, readings.CSV_ORDER)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    scans = [line for line in _plan(wide.where("year = 2020").select("set_id", "DEC")).splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1 and "EqualTo(year,2020)" in scans[0] and "line_no" not in scans[0]


def test_one_key_under_several_tax_ids(spark):
    rows = [("D", tax, "S", 2020, month, value, 0.0, 0.0, 0.0, "n")
            for tax, month, value in (("2", 1, 1.0), ("10", 1, 1.0), ("2", 1, 5.0), ("2", 2, 1.0), ("2", 2, 3.0))]
    found = merge.tax_id_conflicts(spark.createDataFrame(rows, WIDE_SCHEMA), "csv").collect()
    assert [(r.source, r.month, r.tax_ids, r.kept_tax_id) for r in found] == [("csv", 1, ["10", "2"], "2")]
