"""Round trips of the stored table, atomic publishing, exports and the data contract.

Rows are made up for the test.
"""

from __future__ import annotations

import csv
import glob
import os

import pytest

from continuum.config import WIDE_SCHEMA
from continuum.operators import quality
from continuum.session import STORED_ROWS, store

ROWS = [
    ("A/B SÃO", "00000000000001", "10", 2020, 1, 1.0, 2.0, 0.0, None, " Vila  "),
    ("045", "00000000000002", "11", 2020, 13, 0.0, 0.0, 0.0, 0.0, "Centro"),
    ("LUZ D", "00000000000003", "12", 2021, 2, 3.5, 1.0, 0.5, 0.5, 'Nome "com" aspas, e vírgula'),
    ("LUZ D", "00000000000003", "12", 2021, 2, 3.5, 1.0, 0.5, 0.5, 'Nome "com" aspas, e vírgula'),
]


@pytest.fixture
def stored(spark):
    return spark.createDataFrame(ROWS, WIDE_SCHEMA)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_contract_rules_and_failure_cases(spark):
    rows = [("D", "1", "1", y, 1, d, 0.0, 0.0, 0.0, "n") for y, d in
            [(1999, 0.0), (2000, 0.0), (2025, 0.0), (2026, 0.0), (2010, -1.0)]]
    df = spark.createDataFrame(rows, WIDE_SCHEMA)
    counts = {r.rule: r.violations for r in quality.validate_contract(df).collect()}
    assert counts == {"year_range": 2, "DEC_non_negative": 1, "FEC_non_negative": 0, "DIC_non_negative": 0,
                      "FIC_non_negative": 0, "distributor_not_null": 0}
    cases = quality.failure_cases(df).collect()
    assert sorted((c.rule, c.failure_value) for c in cases) == [
        ("DEC_non_negative", -1.0), ("year_range", 1999.0), ("year_range", 2026.0)]


def test_contract_schema_check(spark):
    df = spark.createDataFrame([("D", "2020")], "distributor string, year string")
    with pytest.raises(ValueError):
        quality.validate_contract(df)


def test_stored_tables_are_cut_into_files_of_few_rows(spark):
    stored = store(spark.range(2 * STORED_ROWS + 1).coalesce(1), "numbers")
    assert len(stored.inputFiles()) == 3
    assert stored.count() == 2 * STORED_ROWS + 1
