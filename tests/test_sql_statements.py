"""Every job that has a SQL statement returns the same rows as that statement in DuckDB."""

from __future__ import annotations

import pytest

from continuum.plans import dashboard, ingest
from tests.frames import assert_same_rows

DASHBOARD = [
    "available_indicators", "available_years", "list_distributors", "kpi_summary", "kpi_text", "kpi_page",
    "annual_trend",
    "historical_mean", "rank_distributors", "baseline_stats", "set_means", "rank_sets", "top_worst_sets",
    "top_best_sets", "extreme_sets", "worst_set_history", "best_set_history", "repeat_worst_sets",
    "zscore_rows", "anomaly_report", "anomaly_counts", "set_scorecard", "set_coverage", "set_name_conflicts",
    "duplicate_keys_report", "audit_published", "scenario_percentile", "mean_position", "monthly_mean_series",
    "dense_monthly_series", "forecast_eligibility", "series_gap_report", "series_page", "twelve_month_totals", "lasting_changes",
]

INGEST = {
    "parse_csv_lines": ingest.parse_csv_lines,
    "quarantine_csv_lines": ingest.quarantine_csv_lines,
    "flatten_api_records": ingest.flatten_api_records,
    "typed_csv_readings": ingest.typed_csv_readings,
    "typed_api_readings": ingest.typed_api_readings,
    "latest_set_names": ingest.latest_set_names_job,
    "standardize_csv": ingest.standardize_csv,
    "standardize_api": ingest.standardize_api,
    "merge_sources": ingest.merge_sources,
    "stage_row_counts": ingest.stage_row_counts,
    "validate_contract": ingest.validate_contract,
    "failure_cases": ingest.failure_cases,
    "publish_if_valid": ingest.publish_if_valid_job,
    "extra_indicators": ingest.extra_indicators,
    "values_lost_to_api": ingest.values_lost_to_api,
    "publish_valid_partitions": ingest.publish_valid_partitions,
    "source_overlap_report": ingest.source_overlap_report,
    "tax_id_conflicts": ingest.tax_id_conflicts,
    "worst_sets_dec_2020": ingest.worst_sets_dec_2020,
}


@pytest.mark.parametrize("name", DASHBOARD)
def test_dashboard_job_matches_sql(spark, sf_small, name):
    assert_same_rows(getattr(dashboard, name)(spark, sf_small), sf_small, getattr(dashboard, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", sorted(INGEST))
def test_ingest_job_matches_sql(spark, sf_tiny, name):
    assert_same_rows(INGEST[name](spark, sf_tiny), sf_tiny, getattr(ingest, name.upper() + "_SQL"))
