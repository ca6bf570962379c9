"""Dashboard jobs over the stored wide table, for every distributor at once.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; ``tables_dir`` holds
``published_indices`` (and ``scenarios`` for the what-if jobs).  The ``*_SQL``
constants state the same results in DuckDB SQL over those tables; the tests compare
each job with its statement.  Means in the statements, like those of the jobs, are
taken over exact decimal sums so that ranking ties do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from continuum import tables
from continuum.config import ANOMALY_THRESHOLD, TOP_K, VALID_YEAR_RANGE
from continuum.operators import anomalies, indicators, quality, series, sets, whatif

# --- DuckDB SQL statements of the results ----------------------------------------------------------------

LONG_VALUES_SQL = """
long_values AS (
    SELECT distributor, tax_id, set_id, set_name, year, month, 'DEC' AS indicator, DEC AS value FROM published_indices
    UNION ALL SELECT distributor, tax_id, set_id, set_name, year, month, 'FEC', FEC FROM published_indices
    UNION ALL SELECT distributor, tax_id, set_id, set_name, year, month, 'DIC', DIC FROM published_indices
    UNION ALL SELECT distributor, tax_id, set_id, set_name, year, month, 'FIC', FIC FROM published_indices
)"""

# Exact mean of a DOUBLE column, as the jobs compute it.
_MEAN = "avg(CAST(value AS DECIMAL(38,12)))::DOUBLE"

AVAILABLE_INDICATORS_SQL = f"""
WITH {LONG_VALUES_SQL}
SELECT distributor, indicator FROM long_values GROUP BY distributor, indicator HAVING sum(value) > 0
"""

AVAILABLE_YEARS_SQL = "SELECT DISTINCT distributor, year FROM published_indices"

LIST_DISTRIBUTORS_SQL = r"""
SELECT DISTINCT d AS distributor FROM (
    SELECT regexp_replace(distributor, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS d
    FROM published_indices) WHERE length(d) > 0
"""

KPI_SUMMARY_SQL = f"""
WITH {LONG_VALUES_SQL}
SELECT distributor, indicator, year, {_MEAN} AS mean_value, max(value) AS max_value,
       coalesce(min(value) FILTER (WHERE value > 0), 0.0) AS best_value
FROM long_values GROUP BY distributor, indicator, year
"""

_KPI_CTE = f"""{LONG_VALUES_SQL},
kpis AS (
    SELECT distributor, indicator, year, {_MEAN} AS mean_value, max(value) AS max_value,
           coalesce(min(value) FILTER (WHERE value > 0), 0.0) AS best_value
    FROM long_values GROUP BY distributor, indicator, year
)"""

# printf rounds the exact binary value half to even, like the jobs' two-decimal text.
KPI_TEXT_SQL = f"""
WITH {_KPI_CTE}
SELECT distributor, indicator, year, printf('%.2f', mean_value + 0.0) AS mean_text,
       printf('%.2f', max_value + 0.0) AS max_text, printf('%.2f', best_value + 0.0) AS best_text
FROM kpis
"""

KPI_PAGE_SQL = f"""
WITH {_KPI_CTE},
available AS (SELECT distributor, indicator FROM long_values GROUP BY ALL HAVING sum(value) > 0)
SELECT k.distributor, k.indicator, k.year, k.mean_value, k.max_value, k.best_value,
       printf('%.2f', k.mean_value + 0.0) AS mean_text, printf('%.2f', k.max_value + 0.0) AS max_text,
       printf('%.2f', k.best_value + 0.0) AS best_text
FROM kpis k JOIN available a USING (distributor, indicator)
"""

ANNUAL_TREND_SQL = f"""
WITH {LONG_VALUES_SQL}
SELECT distributor, indicator, year, {_MEAN} AS mean_value FROM long_values GROUP BY distributor, indicator, year
"""

HISTORICAL_MEAN_SQL = f"""
WITH {LONG_VALUES_SQL}
SELECT distributor, indicator, {_MEAN} AS mean_value, count(value) AS n_values
FROM long_values GROUP BY distributor, indicator
"""

RANK_DISTRIBUTORS_SQL = f"""
WITH {LONG_VALUES_SQL},
trend AS (SELECT distributor, indicator, year, {_MEAN} AS mean_value FROM long_values GROUP BY ALL)
SELECT indicator, year,
       CAST(row_number() OVER (PARTITION BY indicator, year ORDER BY mean_value DESC, distributor) AS INTEGER) AS rank,
       distributor, mean_value
FROM trend WHERE mean_value IS NOT NULL
"""

BASELINE_STATS_SQL = f"""
WITH {LONG_VALUES_SQL}
SELECT distributor, indicator, set_id, count(value) AS n_values,
       coalesce({_MEAN}, 0.0) AS hist_mean,
       CASE WHEN count(value) >= 2 THEN coalesce(stddev_samp(value), 0.0) ELSE 0.0 END AS hist_std
FROM long_values GROUP BY distributor, indicator, set_id
"""

SET_MEANS_SQL = f"""
WITH {LONG_VALUES_SQL}
SELECT distributor, indicator, year, set_id, set_name, {_MEAN} AS mean_value
FROM long_values GROUP BY distributor, indicator, year, set_id, set_name
"""

_SET_MEANS_CTE = f"""{LONG_VALUES_SQL},
set_means AS (
    SELECT distributor, indicator, year, set_id, set_name, {_MEAN} AS mean_value, count(value) AS n_values
    FROM long_values GROUP BY distributor, indicator, year, set_id, set_name
),
ranked AS (
    SELECT *,
        CAST(row_number() OVER (PARTITION BY distributor, indicator, year
             ORDER BY mean_value DESC, set_id, set_name) AS INTEGER) AS rank_worst,
        CAST(row_number() OVER (PARTITION BY distributor, indicator, year
             ORDER BY mean_value ASC, set_id, set_name) AS INTEGER) AS rank_best
    FROM set_means WHERE mean_value IS NOT NULL
)"""

RANK_SETS_SQL = f"""
WITH {_SET_MEANS_CTE}
SELECT distributor, indicator, year, rank_worst, set_id, set_name, mean_value FROM ranked
"""

TOP_WORST_SETS_SQL = f"""
WITH {_SET_MEANS_CTE}
SELECT distributor, indicator, year, rank_worst, set_id, set_name, mean_value FROM ranked WHERE rank_worst <= {TOP_K}
"""

TOP_BEST_SETS_SQL = f"""
WITH {_SET_MEANS_CTE}
SELECT distributor, indicator, year, rank_best, set_id, set_name, mean_value FROM ranked WHERE rank_best <= {TOP_K}
"""

EXTREME_SETS_SQL = f"""
WITH {_SET_MEANS_CTE}
SELECT w.distributor, w.indicator, w.year, w.set_id AS worst_set_id, w.set_name AS worst_set_name,
       b.set_id AS best_set_id, b.set_name AS best_set_name
FROM ranked w JOIN ranked b
  ON w.distributor = b.distributor AND w.indicator = b.indicator AND w.year = b.year
WHERE w.rank_worst = 1 AND b.rank_best = 1
"""

_SET_HISTORY_SQL = """
WITH {cte},
picked AS (SELECT distributor, indicator, year AS selected_year, set_id FROM ranked WHERE {rank} = 1)
SELECT p.distributor, p.indicator, p.selected_year, p.set_id, l.year,
       avg(CAST(l.value AS DECIMAL(38,12)))::DOUBLE AS mean_value
FROM picked p JOIN long_values l
  ON l.distributor = p.distributor AND l.indicator = p.indicator AND l.set_id = p.set_id
GROUP BY p.distributor, p.indicator, p.selected_year, p.set_id, l.year
"""
WORST_SET_HISTORY_SQL = _SET_HISTORY_SQL.format(cte=_SET_MEANS_CTE, rank="rank_worst")
BEST_SET_HISTORY_SQL = _SET_HISTORY_SQL.format(cte=_SET_MEANS_CTE, rank="rank_best")

REPEAT_WORST_SETS_SQL = f"""
WITH {_SET_MEANS_CTE}
SELECT distributor, indicator, set_id, CAST(count(DISTINCT year) AS INTEGER) AS years_in_worst,
       min(year) AS first_year, max(year) AS last_year
FROM ranked WHERE rank_worst <= {TOP_K}
GROUP BY distributor, indicator, set_id HAVING count(DISTINCT year) >= 3
"""

_ZSCORE_CTE = f"""{LONG_VALUES_SQL},
stats AS (
    SELECT distributor, indicator, set_id, coalesce({_MEAN}, 0.0) AS hist_mean,
           CASE WHEN count(value) >= 2 THEN coalesce(stddev_samp(value), 0.0) ELSE 0.0 END AS hist_std
    FROM long_values GROUP BY distributor, indicator, set_id
),
scored AS (
    SELECT l.distributor, l.indicator, l.set_id, l.set_name, l.year, l.month, l.value, s.hist_mean,
           (l.value - s.hist_mean) / (s.hist_std + 0.000001) AS z_score
    FROM long_values l JOIN stats s USING (distributor, indicator, set_id)
    WHERE l.value IS NOT NULL
)"""

ZSCORE_ROWS_SQL = f"WITH {_ZSCORE_CTE} SELECT * FROM scored"

ANOMALY_REPORT_SQL = f"WITH {_ZSCORE_CTE} SELECT * FROM scored WHERE abs(z_score) > {ANOMALY_THRESHOLD}"

ANOMALY_COUNTS_SQL = f"""
WITH {_ZSCORE_CTE}
SELECT distributor, indicator, year,
       count(*) FILTER (WHERE abs(z_score) > {ANOMALY_THRESHOLD}) AS anomalies,
       count(*) FILTER (WHERE abs(z_score) > {ANOMALY_THRESHOLD} AND z_score > 0) AS high,
       count(*) FILTER (WHERE abs(z_score) > {ANOMALY_THRESHOLD} AND z_score < 0) AS low
FROM scored GROUP BY distributor, indicator, year
"""

SET_SCORECARD_SQL = f"""
WITH {_SET_MEANS_CTE},
stats AS (
    SELECT distributor, indicator, set_id, coalesce({_MEAN}, 0.0) AS hist_mean,
           CASE WHEN count(value) >= 2 THEN coalesce(stddev_samp(value), 0.0) ELSE 0.0 END AS hist_std
    FROM long_values GROUP BY distributor, indicator, set_id
),
flags AS (
    SELECT l.distributor, l.indicator, l.year, l.set_id, l.set_name, count(*) AS anomalies
    FROM long_values l JOIN stats s USING (distributor, indicator, set_id)
    WHERE l.value IS NOT NULL AND abs((l.value - s.hist_mean) / (s.hist_std + 0.000001)) > {ANOMALY_THRESHOLD}
    GROUP BY ALL
)
SELECT r.distributor, r.indicator, r.year, r.set_id, r.set_name, r.mean_value, r.rank_worst, r.rank_best,
       r.n_values, coalesce(f.anomalies, 0) AS anomalies
FROM ranked r LEFT JOIN flags f USING (distributor, indicator, year, set_id, set_name)
"""

SET_COVERAGE_SQL = """
WITH m AS (
    SELECT *, CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS ms FROM published_indices
)
SELECT distributor, set_id, min(ms) AS first_month, max(ms) AS last_month,
       CAST(datediff('month', min(ms), max(ms)) + 1 AS INTEGER) AS span_months,
       CAST(count(DISTINCT ms) AS INTEGER) AS reported_months, count(*) AS rows,
       CAST(count(DISTINCT set_name) AS INTEGER) AS names
FROM m GROUP BY distributor, set_id
"""

SET_NAME_CONFLICTS_SQL = """
SELECT distributor, set_id, list_sort(list(DISTINCT set_name)) AS names,
       CAST(count(DISTINCT set_name) AS INTEGER) AS n_names
FROM published_indices GROUP BY distributor, set_id HAVING count(DISTINCT set_name) > 1
"""

DUPLICATE_KEYS_REPORT_SQL = """
WITH v AS (
    SELECT distributor, tax_id, set_id, year, month, DEC, FEC, DIC, FIC, set_name, count(*) AS n
    FROM published_indices GROUP BY ALL
)
SELECT distributor, set_id, year, month, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions
FROM v GROUP BY distributor, set_id, year, month HAVING sum(n) > 1
"""

AUDIT_PUBLISHED_SQL = """
WITH k AS (SELECT count(*) AS c FROM published_indices GROUP BY distributor, set_id, year, month)
SELECT 'year_range' AS rule, count(*) FILTER (WHERE NOT coalesce(year BETWEEN 2000 AND 2025, false)) AS violations FROM published_indices
UNION ALL SELECT 'DEC_non_negative', count(*) FILTER (WHERE DEC < 0) FROM published_indices
UNION ALL SELECT 'FEC_non_negative', count(*) FILTER (WHERE FEC < 0) FROM published_indices
UNION ALL SELECT 'DIC_non_negative', count(*) FILTER (WHERE DIC < 0) FROM published_indices
UNION ALL SELECT 'FIC_non_negative', count(*) FILTER (WHERE FIC < 0) FROM published_indices
UNION ALL SELECT 'distributor_not_null', count(*) FILTER (WHERE distributor IS NULL) FROM published_indices
UNION ALL SELECT 'month_range', count(*) FILTER (WHERE NOT coalesce(month BETWEEN 1 AND 12, false)) FROM published_indices
UNION ALL SELECT 'duplicate_key', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM k
"""

_HISTORY_CTE = f"""{LONG_VALUES_SQL},
history AS (SELECT distributor, indicator, value FROM long_values WHERE value IS NOT NULL)"""

SCENARIO_PERCENTILE_SQL = f"""
WITH {_HISTORY_CTE}
SELECT s.scenario_id, s.distributor, s.indicator, s.candidate,
       CASE WHEN s.candidate IS NULL OR count(h.value) = 0 THEN NULL
            ELSE 100.0 * count(h.value) FILTER (WHERE h.value < s.candidate) / count(h.value) END AS pct_below
FROM scenarios s LEFT JOIN history h ON h.distributor = s.distributor AND h.indicator = s.indicator
GROUP BY s.scenario_id, s.distributor, s.indicator, s.candidate
"""

MEAN_POSITION_SQL = f"""
WITH {_HISTORY_CTE},
means AS (SELECT distributor, indicator, {_MEAN} AS mean_value FROM history GROUP BY ALL)
SELECT m.distributor, m.indicator, m.mean_value,
       100.0 * count(*) FILTER (WHERE h.value < m.mean_value) / count(*) AS pct_below
FROM means m JOIN history h USING (distributor, indicator)
GROUP BY m.distributor, m.indicator, m.mean_value
"""

MONTHLY_MEAN_SERIES_SQL = f"""
WITH {LONG_VALUES_SQL}
SELECT distributor, indicator, make_date(year, month, 1) AS month_start, {_MEAN} AS value
FROM long_values WHERE month BETWEEN 1 AND 12 GROUP BY distributor, indicator, year, month
"""

DENSE_SERIES_CTE = f"""{LONG_VALUES_SQL},
monthly AS (
    SELECT distributor, indicator, make_date(year, month, 1) AS month_start, {_MEAN} AS value
    FROM long_values WHERE month BETWEEN 1 AND 12 GROUP BY distributor, indicator, year, month
),
bounds AS (
    SELECT distributor, indicator, min(month_start) AS lo, max(month_start) AS hi,
           avg(CAST(value AS DECIMAL(38,12)))::DOUBLE AS fill
    FROM monthly GROUP BY distributor, indicator
),
grid AS (
    SELECT distributor, indicator, fill, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM bounds
),
dense AS (
    SELECT g.distributor, g.indicator, g.month_start, coalesce(m.value, g.fill) AS value,
           (m.value IS NULL AND g.fill IS NOT NULL) AS filled
    FROM grid g LEFT JOIN monthly m USING (distributor, indicator, month_start)
),
eligibility AS (
    SELECT distributor, indicator, CAST(count(value) AS INTEGER) AS span_months,
           CAST(count(*) FILTER (WHERE NOT filled AND value IS NOT NULL) AS INTEGER) AS observed_months,
           count(value) >= 24 AS eligible
    FROM dense GROUP BY distributor, indicator
)"""

DENSE_MONTHLY_SERIES_SQL = f"WITH {DENSE_SERIES_CTE} SELECT * FROM dense"

FORECAST_ELIGIBILITY_SQL = f"WITH {DENSE_SERIES_CTE} SELECT * FROM eligibility"

TWELVE_MONTH_TOTALS_SQL = """
WITH monthly AS (
    SELECT distributor, set_id, make_date(year, month, 1) AS month_start, avg(DEC) AS dec_mean, avg(FEC) AS fec_mean
    FROM published_indices WHERE month BETWEEN 1 AND 12 GROUP BY ALL
),
totals AS (
    SELECT distributor, set_id, month_start, CAST(count(*) OVER w AS INTEGER) AS months_reported,
           sum(dec_mean) OVER w AS dec_total, sum(fec_mean) OVER w AS fec_total
    FROM monthly WINDOW w AS (PARTITION BY distributor, set_id ORDER BY month_start RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN fec_total > 0.000001 THEN dec_total / fec_total END AS hours_per_outage FROM totals"""

SERIES_GAP_REPORT_SQL = f"""
WITH {DENSE_SERIES_CTE},
idx AS (
    SELECT *, row_number() OVER (PARTITION BY distributor, indicator ORDER BY month_start) AS i FROM dense
),
runs AS (
    SELECT distributor, indicator,
           i - row_number() OVER (PARTITION BY distributor, indicator ORDER BY i) AS run
    FROM idx WHERE filled
),
longest AS (
    SELECT distributor, indicator, max(c) AS longest_gap
    FROM (SELECT distributor, indicator, run, count(*) AS c FROM runs GROUP BY ALL) GROUP BY ALL
)
SELECT d.distributor, d.indicator, min(month_start) AS first_month, max(month_start) AS last_month,
       CAST(datediff('month', min(month_start), max(month_start)) + 1 AS INTEGER) AS span_months,
       CAST(count(*) FILTER (WHERE filled) AS INTEGER) AS missing_months,
       CAST(coalesce(any_value(l.longest_gap), 0) AS INTEGER) AS longest_gap
FROM dense d LEFT JOIN longest l USING (distributor, indicator)
GROUP BY d.distributor, d.indicator
"""

SERIES_PAGE_SQL = f"""
WITH {DENSE_SERIES_CTE},
available AS (SELECT distributor, indicator FROM long_values GROUP BY ALL HAVING sum(value) > 0)
SELECT d.distributor, d.indicator, d.month_start, d.value, d.filled, e.eligible
FROM dense d JOIN available a USING (distributor, indicator) JOIN eligibility e USING (distributor, indicator)
"""

# Every cut of a series into two parts of at least 12 months, with the deviations left in both.
LASTING_CHANGES_SQL = f"""
WITH {LONG_VALUES_SQL},
monthly AS (
    SELECT distributor, indicator, set_id, make_date(year, month, 1) AS month_start, {_MEAN} AS value
    FROM long_values WHERE month BETWEEN 1 AND 12 AND value IS NOT NULL GROUP BY ALL
),
cuts AS (
    SELECT distributor, indicator, set_id, month_start AS change_month,
           count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
           avg(value) OVER earlier AS mean_before, avg(value) OVER later AS mean_after,
           var_pop(value) OVER earlier * count(*) OVER earlier + var_pop(value) OVER later * count(*) OVER later AS left_over,
           var_pop(value) OVER series * count(*) OVER series AS scatter
    FROM monthly
    WINDOW series AS (PARTITION BY distributor, indicator, set_id),
           earlier AS (PARTITION BY distributor, indicator, set_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY distributor, indicator, set_id ORDER BY month_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
possible AS (
    SELECT *, min(left_over) OVER (PARTITION BY distributor, indicator, set_id) AS least
    FROM cuts WHERE n_before >= 12 AND n_after >= 12 AND scatter >= 0.000001
)
SELECT distributor, indicator, set_id, change_month, mean_before, mean_after, 1 - left_over / scatter AS explained
FROM possible WHERE left_over <= least + 0.000001
QUALIFY row_number() OVER (PARTITION BY distributor, indicator, set_id ORDER BY change_month) = 1
"""

# --- jobs ---------------------------------------------------------------------------


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_published(spark, tables_dir)


def available_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core indicators each distributor actually reports (total above zero)."""
    return indicators.available_indicators(_stored(spark, tables_dir))


def available_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years present per distributor."""
    return indicators.available_years(_stored(spark, tables_dir))


def list_distributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distributors present in the stored table (trimmed, non-empty)."""
    return indicators.list_distributors(_stored(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean, worst and best value per distributor and indicator."""
    return indicators.kpi_summary(_stored(spark, tables_dir))


def kpi_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly KPIs as two-decimal text."""
    return indicators.kpi_text(indicators.kpi_summary(_stored(spark, tables_dir)))


def kpi_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overview page: KPIs and their text for the reported indicators."""
    return indicators.kpi_page(_stored(spark, tables_dir))


def annual_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per year over the whole history, per distributor and indicator."""
    return indicators.annual_trend(_stored(spark, tables_dir))


def historical_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-history mean per distributor and indicator (default what-if value)."""
    return indicators.historical_mean(_stored(spark, tables_dir))


def rank_distributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distributors ranked against each other by yearly mean."""
    return indicators.rank_distributors(indicators.annual_trend(_stored(spark, tables_dir)))


def baseline_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each set's all-years mean and sample standard deviation."""
    return anomalies.baseline_stats(_stored(spark, tables_dir))


def set_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value of each set in each year."""
    return sets.set_means(_stored(spark, tables_dir))


def rank_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full ranking of sets, worst to best."""
    return sets.rank_sets(sets.set_means(_stored(spark, tables_dir)))


def top_worst_sets(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k worst sets per distributor, indicator and year."""
    return sets.top_worst_sets(sets.set_means(_stored(spark, tables_dir)), k)


def top_best_sets(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k best sets per distributor, indicator and year."""
    return sets.top_best_sets(sets.set_means(_stored(spark, tables_dir)), k)


def extreme_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single worst and best set per distributor, indicator and year."""
    return sets.extreme_sets(sets.set_means(_stored(spark, tables_dir)))


def worst_set_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means across the whole history of each year's worst set."""
    stored = _stored(spark, tables_dir)
    return sets.set_history(stored, sets.extreme_sets(sets.set_means(stored)), "worst")


def best_set_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means across the whole history of each year's best set."""
    stored = _stored(spark, tables_dir)
    return sets.set_history(stored, sets.extreme_sets(sets.set_means(stored)), "best")


def repeat_worst_sets(spark: SparkSession, tables_dir: str, k: int = TOP_K, min_years: int = 3) -> DataFrame:
    """Sets among a distributor's k worst in at least ``min_years`` years."""
    worst = sets.top_worst_sets(sets.set_means(_stored(spark, tables_dir)), k)
    return sets.repeat_worst_sets(worst, min_years)


def zscore_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly value scored against its set's whole history."""
    return anomalies.zscore_rows(_stored(spark, tables_dir))


def anomaly_report(spark: SparkSession, tables_dir: str, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Monthly values with an absolute z-score above the threshold."""
    return anomalies.anomaly_report(anomalies.zscore_rows(_stored(spark, tables_dir)), threshold)


def anomaly_counts(spark: SparkSession, tables_dir: str, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Number of anomalies (high and low) per distributor, indicator and year."""
    return anomalies.anomaly_counts(anomalies.zscore_rows(_stored(spark, tables_dir)), threshold)


def set_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets page: mean, both ranks, value count and anomaly count per set and year."""
    stored = _stored(spark, tables_dir)
    flagged = anomalies.anomaly_report(anomalies.zscore_rows(stored))
    return sets.set_scorecard(sets.set_means(stored, with_counts=True), flagged)


def set_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting span and completeness of each set's history."""
    return sets.set_coverage(_stored(spark, tables_dir))


def approx_distinct_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of reporting sets per distributor and year."""
    return sets.approx_distinct_sets(_stored(spark, tables_dir))


def scenario_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each distributor's history strictly below every what-if candidate."""
    return whatif.scenario_percentile(_stored(spark, tables_dir), tables.read_scenarios(spark, tables_dir))


def approx_scenario_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if placement from approximate quantile sketches."""
    return whatif.approx_scenario_percentile(_stored(spark, tables_dir), tables.read_scenarios(spark, tables_dir))


def mean_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each distributor's historical mean falls within its own history."""
    stored = _stored(spark, tables_dir)
    return whatif.mean_position(stored, indicators.historical_mean(stored))


def history_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of each distributor's history."""
    return whatif.history_quantiles_approx(_stored(spark, tables_dir))


def monthly_mean_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean across sets per distributor and indicator."""
    return series.monthly_mean_series(_stored(spark, tables_dir))


def dense_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free monthly series, gaps filled with the mean of monthly means."""
    return series.dense_monthly_series(series.monthly_mean_series(_stored(spark, tables_dir)))


def forecast_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which series are long enough (24 months after filling) to forecast."""
    dense = series.dense_monthly_series(series.monthly_mean_series(_stored(spark, tables_dir)))
    return series.forecast_eligibility(dense)


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled months and the longest gap of every series."""
    dense = series.dense_monthly_series(series.monthly_mean_series(_stored(spark, tables_dir)))
    return series.series_gap_report(dense)


def twelve_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running twelve-month totals of outage hours and outages per set."""
    return series.twelve_month_totals(_stored(spark, tables_dir))


def lasting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month in which each set's level shifted most."""
    keys = [*series.SERIES, "set_id"]
    return series.lasting_changes(series.monthly_mean_series(_stored(spark, tables_dir), keys), keys)


def expected_worst_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every set's expected mean and rank in the coming year, and in the last year on record to compare."""
    last_year = VALID_YEAR_RANGE[1]
    return sets.expected_sets(sets.set_year_means(_stored(spark, tables_dir)), [last_year, last_year + 1])


def series_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-series page: dense history of reported indicators with the eligibility flag."""
    stored = _stored(spark, tables_dir)
    dense = series.dense_monthly_series(series.monthly_mean_series(stored))
    return series.series_page(dense, series.forecast_eligibility(dense), indicators.available_indicators(stored))


def audit_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows checked against the contract, month range and key uniqueness."""
    return quality.audit_published(_stored(spark, tables_dir))


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys occurring more than once and whether the copies agree."""
    return quality.duplicate_keys_report(_stored(spark, tables_dir))


def set_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set ids carrying more than one name."""
    return quality.set_name_conflicts(_stored(spark, tables_dir))
