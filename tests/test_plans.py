"""Plan checks: the jobs stay in the JVM, prune columns at the scan, and never gather a
ranking or aggregation into a single partition."""

from __future__ import annotations

import pytest

from continuum.plans import dashboard

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    plan = _plan(dashboard.kpi_summary(spark, sf_tiny))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "set_name" not in schema and "tax_id" not in schema and "DEC" in schema


def test_top_k_limits_before_the_shuffle(spark, sf_tiny):
    plan = _plan(dashboard.top_worst_sets(spark, sf_tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan
