"""The scheduled dashboard refresh: every dashboard table for all distributors in one run.

The stored table is read once per table family; the small results shared by several
outputs (set means, each set's baseline, dense series) are stored so that each is computed once.
Scored rows, four for each stored one, are never stored.  All outputs become current together:
until the last one is written, readers see the tables of the refresh before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from continuum import tables
from continuum.operators import anomalies, forecast, indicators, series, sets, whatif
from continuum.plans import dashboard
from continuum.session import store, work_path
from continuum.sinks.tables import TableSet

#: Columns that say what a figure is about, with their types; all other columns are measures.
FIGURE_KEYS = {"distributor": "string", "indicator": "string", "selected_year": "int", "year": "int", "month": "int",
               "set_id": "string", "set_name": "string", "scenario_id": "long"}

#: Tables whose figures are listed, with their measures and the SQL that states their rows.
FIGURE_TABLES = {
    "kpi_summary": (["mean_value", "max_value", "best_value"], dashboard.KPI_SUMMARY_SQL),
    "annual_trend": (["mean_value"], dashboard.ANNUAL_TREND_SQL),
    "rank_sets": (["rank_worst", "mean_value"], dashboard.RANK_SETS_SQL),
    "worst_set_history": (["mean_value"], dashboard.WORST_SET_HISTORY_SQL),
    "best_set_history": (["mean_value"], dashboard.BEST_SET_HISTORY_SQL),
    "anomaly_report": (["value", "hist_mean", "z_score"], dashboard.ANOMALY_REPORT_SQL),
    "dense_monthly_series": (["value", "filled"], dashboard.DENSE_MONTHLY_SERIES_SQL),
    "historical_mean": (["mean_value", "n_values"], dashboard.HISTORICAL_MEAN_SQL),
    "scenario_percentile": (["candidate", "pct_below"], dashboard.SCENARIO_PERCENTILE_SQL),
}

DASHBOARD_FIGURES_SQL = "WITH " + ",\n".join(f"t_{name} AS MATERIALIZED ({sql})" for name, (_, sql) in FIGURE_TABLES.items()) + \
    "\nUNION ALL BY NAME\n".join(
        f"""SELECT '{name}' AS table_name, '{measure}' AS measure, CAST({measure} AS DOUBLE) AS value, * EXCLUDE ({", ".join(measures)}
        {", month_start), year(month_start)::INT AS year, month(month_start)::INT AS month" if name == "dense_monthly_series" else ")"} FROM t_{name}"""
        for name, (measures, _) in FIGURE_TABLES.items() for measure in measures)


def refresh_dashboard(stored: DataFrame, scenarios: DataFrame, out: TableSet) -> DataFrame:
    """Replace every dashboard table in ``out`` at once; returns (table, rows, path) per table."""
    means = store(sets.set_means(stored, with_counts=True), "set-means")
    scored = anomalies.zscore_rows(stored, baseline=store(anomalies.baseline_stats(stored), "baselines"))
    flagged = anomalies.anomaly_report(scored)
    dense = store(series.dense_monthly_series(series.monthly_mean_series(stored)), "dense-series")
    eligibility = series.forecast_eligibility(dense)
    available = indicators.available_indicators(stored)
    trend = indicators.annual_trend(stored)
    extremes = store(sets.extreme_sets(means), "extreme-sets")
    named = means.drop("n_values")
    outputs = {
        "kpi_page": indicators.kpi_page(stored),
        "kpi_summary": indicators.kpi_summary(stored),
        "annual_trend": trend,
        "historical_mean": indicators.historical_mean(stored),
        "rank_distributors": indicators.rank_distributors(trend),
        "set_scorecard": sets.set_scorecard(means, flagged),
        "rank_sets": sets.rank_sets(named),
        "top_worst_sets": sets.top_worst_sets(named),
        "top_best_sets": sets.top_best_sets(named),
        "extreme_sets": extremes,
        "worst_set_history": sets.set_history(stored, extremes, "worst"),
        "best_set_history": sets.set_history(stored, extremes, "best"),
        "anomaly_report": flagged,
        "anomaly_counts": anomalies.anomaly_counts(scored),
        "dense_monthly_series": dense,
        "series_page": series.series_page(dense, eligibility, available),
        "forecast_seasonal_naive": forecast.seasonal_naive_forecast(dense, eligibility),
        "forecast_sarima": forecast.sarima_forecast(dense, eligibility),
        "scenario_percentile": whatif.scenario_percentile(stored, scenarios),
        "mean_position": whatif.mean_position(stored, indicators.historical_mean(stored)),
    }
    path = out.commit(outputs)
    rows = [(name, out.read(name).count(), f"{path}/{name}") for name in outputs]
    return stored.sparkSession.createDataFrame(rows, "table string, rows bigint, path string")


def dashboard_figures(current: TableSet) -> DataFrame:
    """Every figure of the current tables in one long list: table, what it is about, measure and value."""
    def figures(name: str, measures: list[str]) -> DataFrame:
        table = current.read(name)
        if "month_start" in table.columns:
            table = table.withColumns({"year": F.year("month_start"), "month": F.month("month_start")})
        keys = [(F.col(c) if c in table.columns else F.lit(None)).cast(t).alias(c) for c, t in FIGURE_KEYS.items()]
        values = table.select(F.lit(name).alias("table_name"), *keys, *[F.col(m).cast("double").alias(f"of_{m}") for m in measures])
        return values.unpivot(["table_name", *FIGURE_KEYS], [f"of_{m}" for m in measures], "measure", "value").withColumn("measure", F.substring("measure", 4, 99))

    return reduce(DataFrame.unionByName, [figures(name, measures) for name, (measures, _) in FIGURE_TABLES.items()])


def _refreshed(spark: SparkSession, tables_dir: str) -> tuple[TableSet, DataFrame]:
    out = TableSet(spark, work_path(spark, "dashboard"))
    return out, refresh_dashboard(tables.read_published(spark, tables_dir), tables.read_scenarios(spark, tables_dir), out)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and store every dashboard table from the stored wide table and the scenarios."""
    return _refreshed(spark, tables_dir)[1]


def dashboard_refresh_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the dashboard, then list every figure of its stored tables."""
    return dashboard_figures(_refreshed(spark, tables_dir)[0])
