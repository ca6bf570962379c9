"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import os

from continuum.__main__ import available_jobs, main


def test_writes_a_result(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "kpis")
    assert main(["kpi_summary", sf_tiny, "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == available_jobs()["kpi_summary"](spark, sf_tiny).count()
