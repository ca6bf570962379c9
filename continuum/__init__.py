"""continuum: Spark jobs for monthly service-continuity indicators of electricity distributors.

The package ingests raw indicator extracts (semicolon-separated text files and paged
datastore API responses), cleans and pivots them into a wide monthly table, reconciles
the two sources, validates the result against a data contract and publishes it as a
partitioned table.  On the stored table it computes the dashboard analyses (KPIs,
trends, set rankings, z-score anomalies, gap-filled monthly series, seasonal forecasts
and what-if percentiles) for every distributor at once.

Modules:
  functions  column expressions (text cleaning, number parsing, dates, formatting)
  sources    readers for raw CSV lines, API page logs, folders of files, stored tables
  operators  DataFrame -> DataFrame analytics and ingest steps
  sinks      partitioned / versioned table writes and CSV export
  plans      composed jobs taking (spark, tables_dir), plus DuckDB SQL statements of their results
  streaming  Structured Streaming variants of the ingest and dashboard jobs
"""

__version__ = "0.1.0"
