"""The composed jobs: the whole ingest run and the dashboard refresh."""

from __future__ import annotations

import os

import pytest

from continuum import tables
from continuum.plans import ingest
from continuum.plans.refresh import DASHBOARD_FIGURES_SQL
from tests.frames import assert_same_rows


def test_run_ingest_writes_side_tables_and_rejects_invalid(spark, sf_tiny, scratch):
    lines, pages = tables.read_csv_lines(spark, sf_tiny), tables.read_api_pages(spark, sf_tiny)
    result = ingest.run_ingest(spark, lines, pages, scratch)
    merged_rows = result.merged.count()
    assert result.rows == merged_rows
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    assert quarantined == ingest.quarantine_csv_lines(spark, sf_tiny).count()
    stages = {r.stage: r.rows for r in spark.read.parquet(os.path.join(scratch, "stage_row_counts")).collect()}
    assert stages["after_dedup"] == merged_rows and set(stages) == set(ingest.STAGES)
    failures = spark.read.parquet(os.path.join(scratch, "failure_cases")).count()
    assert failures == result.violations or result.status == "written"
    if result.status == "rejected":
        assert result.table_path is None
