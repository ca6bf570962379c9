"""Column functions against plain-Python definitions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from continuum.functions import month_start, parse_decimal_comma, parse_whole_number, two_decimals, unicode_trim
from continuum.functions.text import WHITESPACE_CHARS


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_unicode_trim_matches_python_strip(spark):
    values = [" a ", "\ta ", " b　", "c", "", " ", " d e ", None]
    assert _one(spark, unicode_trim, values) == [None if v is None else v.strip() for v in values]


def test_white_space_at_either_end_is_trimmed_whatever_stands_at_the_other(spark):
    texts = ["a", "~", "a b", "São", "Água", "!\x7f", "€"]
    values = [f"{before}{text}{after}" for text in texts for before in ("", *WHITESPACE_CHARS) for after in ("", *WHITESPACE_CHARS)]
    assert _one(spark, unicode_trim, values) == [v.strip(WHITESPACE_CHARS) for v in values]


def test_decimal_comma_values(spark):
    values = ["1,25", ",25", "1.234,5", "NA", "NULL", "-", "", "-3", "+2,5", "1e3", "NaN", "7", " 4,5 ", "1.", None]
    want = [1.25, 0.25, None, None, None, None, None, -3.0, 2.5, None, None, 7.0, 4.5, 1.0, None]
    assert _one(spark, parse_decimal_comma, values) == want


def test_whole_numbers(spark):
    values = ["2019", "2019.0", "2019.5", "abc", "20l9", "", "13", "007", None, "99999999999"]
    want = [2019, 2019, None, None, None, None, 13, 7, None, None]
    assert _one(spark, parse_whole_number, values) == want


def test_two_decimals_rounds_the_binary_value_half_to_even(spark):
    rng = random.Random(7)
    values = [0.125, 2.675, 0.005, 1.005, -0.0, 0.0, 1234567.891, 2.5, 0.375, None]
    values += [round(rng.uniform(0, 50), rng.choice([2, 3, 4])) for _ in range(300)]
    got = _one(spark, two_decimals, values, "double")
    want = [None if v is None else f"{v + 0.0:.2f}" for v in values]
    assert got == want


def test_month_start(spark):
    df = spark.createDataFrame([(2020, 1), (2020, 12), (2020, 13), (2020, 0), (None, 3)], "y int, m int")
    got = [r[0] for r in df.select(month_start(F.col("y"), F.col("m"))).collect()]
    assert got == [dt.date(2020, 1, 1), dt.date(2020, 12, 1), None, None, None]
