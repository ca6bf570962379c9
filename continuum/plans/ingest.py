"""Ingest jobs: raw extract lines and logged API pages -> validated, published wide table.

Each job takes ``(spark, tables_dir)``; ``tables_dir`` holds ``csv_lines`` (raw lines of
the extract folder) and ``api_pages`` (logged API fetches).  ``run_ingest`` is the whole
job on DataFrames and writes below a table root given by the caller:

* ``<root>/quarantine``: unreadable CSV lines with their reason;
* ``<root>/failure_cases``: every contract violation of the merged table;
* ``<root>/stage_row_counts``: row counts per ingest stage;
* ``<root>/table``: the versioned wide table, partitioned by year then distributor,
  replaced atomically and only when the merged table is non-empty and valid.

Each stage is stored once, counted while it is written, and read by the stages after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from continuum import tables
from continuum.config import API_PAGES_SCHEMA, CORE_INDICATORS, RAW_FIELDS, TOP_K, WIDE_COLUMNS
from continuum.operators import merge, quality, sets, revisions
from continuum.operators.readings import (
    API_ORDER, CSV_ORDER, PLACE_ORDER, latest_set_names, standardize, typed_readings, typed_readings_with_flags,
)
from continuum.session import store, work_path
from continuum.sinks.tables import VersionedTable, read_partitioned, replace_parts, write_partitioned
from continuum.sources import api_pages as api
from continuum.sources import csv_lines as csv
from continuum.sources.csv_folder import read_csv_folder
from continuum.sources.paged_api import Fetcher, page_resources

CSV_KEY = ["file_name", "line_no"]
API_KEY = ["resource_id", "request_offset", "position"]

# --- DuckDB SQL statements of the results -------------------------------------------------------------

# White space removed by trimming: the C0 blanks and separators, space, NEL, no-break
# space, ogham space, U+2000..U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean_sql(x: str) -> str:
    return f"NULLIF({_trim_sql(f'CAST({x} AS VARCHAR)')}, '')"


def _split_sql(x: str) -> str:
    return (
        f"list_transform(regexp_extract_all({x} || ';', '((?:[^;\"]|\"(?:[^\"]|\"\")*\")*);', 1), "
        "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
        "THEN replace(f[2:-2], '\"\"', '\"') ELSE f END)"
    )


def _decimal_sql(x: str) -> str:
    v = f"replace({_trim_sql(f'CAST({x} AS VARCHAR)')}, ',', '.')"
    return f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({v} AS DOUBLE) END"


def _whole_sql(x: str) -> str:
    v = _trim_sql(f"CAST({x} AS VARCHAR)")
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?0*|\\.0+)') "
            f"THEN TRY_CAST(TRY_CAST({v} AS DOUBLE) AS INTEGER) END")


def _present_sql(x: str) -> str:
    return f"coalesce(length({_trim_sql(f'CAST({x} AS VARCHAR)')}), 0) > 0"


_RAW_SELECT = ", ".join(
    f"CASE WHEN coalesce(pos_{n}, 0) > 0 THEN fields[pos_{n}] END AS {n}" for n in RAW_FIELDS
)

CSV_READINGS_CTE = f"""
hdr AS (
    SELECT file_name, list_transform({_split_sql("regexp_replace(line, '^\\x{FEFF}', '')")}, lambda x: {_trim_sql('x')}) AS names
    FROM csv_lines WHERE line_no = 1
),
hdr_pos AS (
    SELECT file_name, len(names) AS header_fields,
           {", ".join(f"list_position(names, '{n}') AS pos_{n}" for n in RAW_FIELDS)}
    FROM hdr
),
data_lines AS (
    SELECT l.file_name, l.line_no, l.line, {_split_sql('l.line')} AS fields, h.*
    FROM csv_lines l LEFT JOIN hdr_pos h USING (file_name)
    WHERE l.line_no > 1 AND NOT regexp_full_match(l.line, '{_WS}*')
),
classified AS (
    SELECT *, CASE
        WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1 THEN 'unclosed_quote'
        WHEN header_fields IS NULL OR len(fields) <> header_fields THEN 'field_count' END AS reason
    FROM data_lines
),
csv_raw AS (SELECT file_name, line_no, {_RAW_SELECT} FROM classified WHERE reason IS NULL)"""

API_RECORDS_CTE = f"""
usable AS (
    SELECT fetch_id, resource_id, request_offset, body FROM api_pages
    WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_extract_string(body, '$.success') = 'true'
),
page_idx AS (
    SELECT resource_id, request_offset, min(fetch_id) AS fetch_id,
           max(coalesce(json_array_length(json_extract(body, '$.result.records')), 0)) AS n
    FROM usable GROUP BY resource_id, request_offset
),
chain AS (
    SELECT resource_id, request_offset, n, fetch_id FROM page_idx WHERE request_offset = 0
    UNION ALL
    SELECT p.resource_id, p.request_offset, p.n, p.fetch_id
    FROM chain c JOIN page_idx p ON p.resource_id = c.resource_id AND p.request_offset = c.request_offset + c.n
    WHERE c.n > 0
),
recs AS (
    SELECT u.resource_id, u.request_offset, json_extract(u.body, '$.result.records[*]') AS lst
    FROM usable u JOIN chain c ON u.fetch_id = c.fetch_id
),
rec AS (SELECT resource_id, request_offset, unnest(range(len(lst))) AS position, lst FROM recs),
api_raw AS (
    SELECT resource_id, request_offset, CAST(position AS INTEGER) AS position,
           TRY_CAST(json_extract(lst[position + 1], '$._id') AS BIGINT) AS record_id,
           {", ".join(f"json_extract_string(lst[position + 1], '$.{n}') AS {n}" for n in RAW_FIELDS)}
    FROM rec
)"""


def _typed_cte(name: str, raw: str, keys: str) -> str:
    return f"""
{name} AS (
    SELECT {keys},
        {_clean_sql('SigAgente')} AS distributor, {_clean_sql('NumCNPJ')} AS tax_id,
        {_clean_sql('IdeConjUndConsumidoras')} AS set_id, {_clean_sql('DscConjUndConsumidoras')} AS set_name,
        {_whole_sql('AnoIndice')} AS year, {_whole_sql('NumPeriodoIndice')} AS month,
        {_decimal_sql('VlrIndiceEnviado')} AS value, SigIndicador AS indicator,
        {_present_sql('AnoIndice')} AND {_present_sql('NumPeriodoIndice')} AS period_given
    FROM {raw}
)"""


def _wide_cte(name: str, typed: str, order: str) -> str:
    means = ", ".join(
        f"coalesce(avg(CAST(value AS DECIMAL(38,12))) FILTER (WHERE indicator = '{i}')::DOUBLE, 0.0) AS {i}"
        for i in CORE_INDICATORS
    )
    return f"""
{name}_names AS (
    SELECT set_id, set_name FROM (
        SELECT set_id, set_name, row_number() OVER (PARTITION BY set_id ORDER BY {order}) AS rn
        FROM {typed}
        WHERE value IS NOT NULL AND indicator IS NOT NULL AND distributor IS NOT NULL
          AND set_id IS NOT NULL AND set_name IS NOT NULL AND period_given
    ) WHERE rn = 1
),
{name}_pivot AS (
    SELECT distributor, tax_id, set_id, year, month, {means}
    FROM {typed}
    WHERE distributor IS NOT NULL AND tax_id IS NOT NULL AND set_id IS NOT NULL AND set_name IS NOT NULL
      AND year IS NOT NULL AND month IS NOT NULL AND value IS NOT NULL AND indicator IS NOT NULL
    GROUP BY distributor, tax_id, set_id, year, month
),
{name} AS (
    SELECT p.distributor, p.tax_id, p.set_id, p.year, p.month, p.DEC, p.FEC, p.DIC, p.FIC, n.set_name
    FROM {name}_pivot p LEFT JOIN {name}_names n USING (set_id)
)"""


INGEST_CTE = (
    CSV_READINGS_CTE + "," + API_RECORDS_CTE + ","
    + _typed_cte("csv_typed", "csv_raw", "file_name, line_no") + ","
    + _typed_cte("api_typed", "api_raw", "resource_id, request_offset, position") + ","
    + _wide_cte("csv_wide", "csv_typed", "file_name DESC, line_no DESC") + ","
    + _wide_cte("api_wide", "api_typed", "request_offset DESC, position DESC, resource_id DESC") + """,
merged AS (
    SELECT distributor, tax_id, set_id, year, month, DEC, FEC, DIC, FIC, set_name FROM (
        SELECT *, row_number() OVER (PARTITION BY distributor, set_id, year, month
                                     ORDER BY src DESC, tax_id DESC) AS rn
        FROM (SELECT *, 0 AS src FROM csv_wide UNION ALL SELECT *, 1 AS src FROM api_wide)
    ) WHERE rn = 1
),
rules AS (
    SELECT
        count(*) FILTER (WHERE NOT coalesce(year BETWEEN 2000 AND 2025, false)) AS year_range,
        count(*) FILTER (WHERE DEC < 0) AS DEC_non_negative, count(*) FILTER (WHERE FEC < 0) AS FEC_non_negative,
        count(*) FILTER (WHERE DIC < 0) AS DIC_non_negative, count(*) FILTER (WHERE FIC < 0) AS FIC_non_negative,
        count(*) FILTER (WHERE distributor IS NULL) AS distributor_not_null,
        count(*) AS n_rows
    FROM merged
)"""
)

PARSE_CSV_LINES_SQL = f"WITH {CSV_READINGS_CTE} SELECT * FROM csv_raw"
QUARANTINE_CSV_LINES_SQL = f"WITH {CSV_READINGS_CTE} SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL"
FLATTEN_API_RECORDS_SQL = f"WITH RECURSIVE {API_RECORDS_CTE} SELECT * FROM api_raw"
TYPED_CSV_READINGS_SQL = f"WITH RECURSIVE {INGEST_CTE} SELECT * EXCLUDE (period_given) FROM csv_typed"
TYPED_API_READINGS_SQL = f"WITH RECURSIVE {INGEST_CTE} SELECT * EXCLUDE (period_given) FROM api_typed"
LATEST_SET_NAMES_SQL = f"""WITH RECURSIVE {INGEST_CTE}
SELECT 'csv' AS source, set_id, set_name FROM csv_wide_names
UNION ALL SELECT 'api', set_id, set_name FROM api_wide_names"""
STANDARDIZE_CSV_SQL = f"WITH RECURSIVE {INGEST_CTE} SELECT * FROM csv_wide"
STANDARDIZE_API_SQL = f"WITH RECURSIVE {INGEST_CTE} SELECT * FROM api_wide"
MERGE_SOURCES_SQL = f"WITH RECURSIVE {INGEST_CTE} SELECT * FROM merged"
UNIFIED_INGEST_SQL = MERGE_SOURCES_SQL
VALIDATE_CONTRACT_SQL = f"""WITH RECURSIVE {INGEST_CTE}
SELECT rule, violations FROM rules UNPIVOT (violations FOR rule IN
    (year_range, DEC_non_negative, FEC_non_negative, DIC_non_negative, FIC_non_negative, distributor_not_null))"""
FAILURE_CASES_SQL = f"""WITH RECURSIVE {INGEST_CTE}
SELECT distributor, set_id, year, month, 'year_range' AS rule, CAST(year AS DOUBLE) AS failure_value
  FROM merged WHERE NOT coalesce(year BETWEEN 2000 AND 2025, false)
UNION ALL SELECT distributor, set_id, year, month, 'DEC_non_negative', DEC FROM merged WHERE DEC < 0
UNION ALL SELECT distributor, set_id, year, month, 'FEC_non_negative', FEC FROM merged WHERE FEC < 0
UNION ALL SELECT distributor, set_id, year, month, 'DIC_non_negative', DIC FROM merged WHERE DIC < 0
UNION ALL SELECT distributor, set_id, year, month, 'FIC_non_negative', FIC FROM merged WHERE FIC < 0
UNION ALL SELECT distributor, set_id, year, month, 'distributor_not_null', NULL FROM merged WHERE distributor IS NULL"""
PUBLISH_IF_VALID_SQL = f"""WITH RECURSIVE {INGEST_CTE}
SELECT CASE WHEN n_rows = 0 THEN 'empty'
            WHEN year_range + DEC_non_negative + FEC_non_negative + DIC_non_negative + FIC_non_negative
                 + distributor_not_null > 0 THEN 'rejected' ELSE 'written' END AS status,
       n_rows AS rows,
       CASE WHEN n_rows = 0 THEN 0 ELSE year_range + DEC_non_negative + FEC_non_negative + DIC_non_negative
            + FIC_non_negative + distributor_not_null END AS violations
FROM rules"""
STAGE_ROW_COUNTS_SQL = f"""WITH RECURSIVE {INGEST_CTE}
SELECT 'csv_data_lines' AS stage, (SELECT count(*) FROM classified) AS rows
UNION ALL SELECT 'csv_quarantined', (SELECT count(*) FROM classified WHERE reason IS NOT NULL)
UNION ALL SELECT 'csv_readings', (SELECT count(*) FROM csv_raw)
UNION ALL SELECT 'csv_wide', (SELECT count(*) FROM csv_wide)
UNION ALL SELECT 'api_records', (SELECT count(*) FROM api_raw)
UNION ALL SELECT 'api_wide', (SELECT count(*) FROM api_wide)
UNION ALL SELECT 'before_dedup', (SELECT count(*) FROM csv_wide) + (SELECT count(*) FROM api_wide)
UNION ALL SELECT 'after_dedup', (SELECT count(*) FROM merged)"""
WORST_SETS_DEC_2020_SQL = f"""WITH RECURSIVE {INGEST_CTE},
means AS (
    SELECT distributor, set_id, set_name, avg(CAST(DEC AS DECIMAL(38,12)))::DOUBLE AS mean_dec
    FROM merged WHERE year = 2020 GROUP BY distributor, set_id, set_name
)
SELECT * FROM (
    SELECT distributor,
           CAST(row_number() OVER (PARTITION BY distributor ORDER BY mean_dec DESC, set_id, set_name) AS INTEGER) AS rank_worst,
           set_id, set_name, mean_dec
    FROM means WHERE mean_dec IS NOT NULL
) WHERE rank_worst <= 20"""
SOURCE_OVERLAP_REPORT_SQL = f"""WITH RECURSIVE {INGEST_CTE},
api_win AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY distributor, set_id, year, month ORDER BY tax_id DESC) AS rn
        FROM api_wide) WHERE rn = 1
),
ck AS (SELECT DISTINCT distributor, set_id, year, month FROM csv_wide),
same AS (
    SELECT DISTINCT c.distributor, c.set_id, c.year, c.month FROM csv_wide c JOIN api_win a
      ON a.distributor = c.distributor AND a.set_id = c.set_id AND a.year = c.year AND a.month = c.month
     AND a.DEC = c.DEC AND a.FEC = c.FEC AND a.DIC = c.DIC AND a.FIC = c.FIC
),
keys AS (
    SELECT coalesce(ck.distributor, a.distributor) AS distributor, coalesce(ck.year, a.year) AS year,
           ck.distributor IS NOT NULL AS in_csv, a.distributor IS NOT NULL AS in_api,
           s.distributor IS NOT NULL AS is_same
    FROM ck FULL OUTER JOIN api_win a
      ON a.distributor = ck.distributor AND a.set_id = ck.set_id AND a.year = ck.year AND a.month = ck.month
    LEFT JOIN same s ON s.distributor = coalesce(ck.distributor, a.distributor)
      AND s.set_id = coalesce(ck.set_id, a.set_id) AND s.year = coalesce(ck.year, a.year)
      AND s.month = coalesce(ck.month, a.month)
)
SELECT distributor, year,
       count(*) FILTER (WHERE in_csv AND NOT in_api) AS csv_only,
       count(*) FILTER (WHERE in_api AND NOT in_csv) AS api_only,
       count(*) FILTER (WHERE in_csv AND in_api) AS both,
       count(*) FILTER (WHERE in_csv AND in_api AND NOT is_same) AS replaced
FROM keys GROUP BY distributor, year"""
TAX_ID_CONFLICTS_SQL = f"""WITH RECURSIVE {INGEST_CTE}
SELECT source, distributor, set_id, year, month, list_sort(list(DISTINCT tax_id)) AS tax_ids, max(tax_id) AS kept_tax_id
FROM (SELECT 'csv' AS source, * FROM csv_wide UNION ALL SELECT 'api', * FROM api_wide)
GROUP BY source, distributor, set_id, year, month HAVING count(DISTINCT tax_id) > 1"""


STAGES = [
    "csv_data_lines", "csv_quarantined", "csv_readings", "csv_wide",
    "api_records", "api_wide", "before_dedup", "after_dedup",
]


EXTRA_INDICATORS_SQL = f"""WITH RECURSIVE {INGEST_CTE},
readings AS (SELECT 'csv' AS source, * EXCLUDE (file_name, line_no) FROM csv_typed
    UNION ALL SELECT 'api', * EXCLUDE (resource_id, request_offset, position) FROM api_typed),
won AS (SELECT m.*, CASE WHEN EXISTS (SELECT 1 FROM api_wide a WHERE a.distributor = m.distributor AND a.set_id = m.set_id
    AND a.year = m.year AND a.month = m.month) THEN 'api' ELSE 'csv' END AS source FROM merged m)
SELECT w.distributor, w.tax_id, w.set_id, w.set_name, w.year, w.month, r.indicator, w.source,
       avg(CAST(r.value AS DECIMAL(38,12)))::DOUBLE AS value
FROM won w JOIN readings r ON r.source = w.source AND r.distributor = w.distributor AND r.tax_id = w.tax_id AND r.set_id = w.set_id
    AND r.year = w.year AND r.month = w.month
WHERE r.set_name IS NOT NULL AND r.value IS NOT NULL AND r.indicator NOT IN ('DEC', 'FEC', 'DIC', 'FIC')
GROUP BY ALL"""
PUBLISH_VALID_PARTITIONS_SQL = f"""WITH RECURSIVE {INGEST_CTE},
good AS (SELECT year, distributor FROM merged GROUP BY ALL
    HAVING bool_and(coalesce(year BETWEEN 2000 AND 2025, false) AND distributor IS NOT NULL
        AND coalesce(DEC >= 0, true) AND coalesce(FEC >= 0, true) AND coalesce(DIC >= 0, true) AND coalesce(FIC >= 0, true)))
SELECT * FROM published_indices p WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.year = p.year AND g.distributor = p.distributor)
UNION ALL SELECT m.* FROM merged m SEMI JOIN good g ON g.year = m.year AND g.distributor = m.distributor"""
VALUES_LOST_TO_API_SQL = f"""WITH RECURSIVE {INGEST_CTE},
best AS (
    SELECT 'csv' AS source, * FROM (SELECT * FROM csv_wide QUALIFY row_number() OVER (PARTITION BY distributor, set_id, year, month ORDER BY tax_id DESC) = 1)
    UNION ALL SELECT 'api', * FROM (SELECT * FROM api_wide QUALIFY row_number() OVER (PARTITION BY distributor, set_id, year, month ORDER BY tax_id DESC) = 1)
),
reported AS (
    SELECT DISTINCT source, distributor, tax_id, set_id, year, month, indicator
    FROM (SELECT 'csv' AS source, * EXCLUDE (file_name, line_no) FROM csv_typed
          UNION ALL SELECT 'api', * EXCLUDE (resource_id, request_offset, position) FROM api_typed)
    WHERE set_name IS NOT NULL AND value IS NOT NULL
),
long AS (
    SELECT b.source, b.distributor, b.set_id, b.year, b.month, b.indicator, b.value, r.source IS NOT NULL AS reported
    FROM (FROM best UNPIVOT (value FOR indicator IN (DEC, FEC, DIC, FIC))) b
    LEFT JOIN reported r USING (source, distributor, tax_id, set_id, year, month, indicator)
)
SELECT c.distributor, c.set_id, c.year, c.month, c.indicator, c.value AS csv_value, a.value AS api_value, a.reported AS api_reported
FROM long c JOIN long a USING (distributor, set_id, year, month, indicator)
WHERE c.source = 'csv' AND a.source = 'api' AND c.reported AND abs(c.value - a.value) >= 0.000001"""


# --- building blocks on DataFrames ---------------------------------------------------

def csv_wide(lines: DataFrame) -> DataFrame:
    raw = csv.parse_csv_lines(lines)
    return standardize(typed_readings_with_flags(raw, CSV_KEY), CSV_ORDER)


def api_wide(pages: DataFrame) -> DataFrame:
    return standardize(typed_readings_with_flags(api.flatten_api_records(pages), API_KEY), API_ORDER, stored=True)


@dataclass
class Sources:
    """Stored results of reading both sources, and the rows seen while each stage was written."""

    quarantine: DataFrame
    csv_wide: DataFrame
    api_wide: DataFrame
    merged: DataFrame
    readings: dict[str, DataFrame]
    counts: dict[str, int]

    def stage_rows(self) -> DataFrame:
        """One row per ingest stage with its row count."""
        counts = self.counts | {"before_dedup": self.counts["csv_wide"] + self.counts["api_wide"]}
        return self.merged.sparkSession.createDataFrame([(stage, counts[stage]) for stage in STAGES], "stage string, rows long")


def read_sources(lines: DataFrame, records: DataFrame, record_key: list[str], record_order: list[str]) -> Sources:
    """Clean, pivot and merge the extract lines and the API's records.

    Every stage is computed once, while it is written, and counted on the way.
    """
    rows, readable = F.count("*"), F.col("reason").isNull()
    classified = csv.classify_lines(lines)
    fields = typed_readings_with_flags(csv.with_raw_fields(classified), [*CSV_KEY, "reason", F.when(~readable, F.col("line")).alias("line")])
    stored, counts = store(fields, "csv-readings", csv_data_lines=rows, csv_quarantined=F.count_if(~readable), csv_readings=F.count_if(readable))
    readings = typed_readings_with_flags(records, record_key)
    readings, of_api = store(readings, "api-readings", api_records=rows)
    cw, of_csv_wide = store(standardize(stored.where(readable), CSV_ORDER, stored=True), "csv-wide", csv_wide=rows)
    aw, of_api_wide = store(standardize(readings, record_order, stored=True), "api-wide", api_wide=rows)
    merged, of_merged = store(merge.merge_sources(cw, aw), "merged", after_dedup=rows)
    return Sources(stored.where(~readable).select(*CSV_KEY, "line", "reason"), cw, aw, merged,
                   {"csv": stored.where(readable), "api": readings},
                   counts | of_api | of_csv_wide | of_api_wide | of_merged)


@dataclass
class IngestResult:
    status: str
    rows: int
    violations: int
    merged: DataFrame
    table_path: str | None


def publish_if_valid(merged: DataFrame, table: VersionedTable,
                     contract: quality.Contract = quality.DEFAULT_CONTRACT) -> tuple[str, int, int]:
    """Write ``merged`` as the table's new version only when it is non-empty and valid.

    Returns ``(status, rows, violations)`` with status 'empty', 'rejected' or 'written';
    on 'empty' or 'rejected' the current version stays untouched.
    """
    rows = merged.count()
    if rows == 0:
        return "empty", 0, 0
    violations = int(quality.validate_contract(merged, contract).agg(F.sum("violations")).first()[0] or 0)
    if violations > 0:
        return "rejected", rows, violations
    table.commit(merged)
    return "written", rows, 0


def publish_parts(merged: DataFrame, table_path: str, root: str, contract: quality.Contract = quality.DEFAULT_CONTRACT) -> DataFrame:
    """Replace the stored parts, each a year of a distributor, whose new rows break no rule.

    Below ``root`` go the ``failure_cases`` of the other parts, and ``parts``, which is also returned: each
    new part as added, replaced or rejected.
    """
    spark = merged.sparkSession
    quality.failure_cases(merged, contract).write.mode("overwrite").parquet(f"{root}/failure_cases")
    part = ["year", "distributor"]
    faults = spark.read.parquet(f"{root}/failure_cases").select(*part).distinct().select(F.struct(*part).alias("bad"))
    old = read_partitioned(spark, table_path).select(*part).distinct().select(F.struct(*part).alias("old"))
    new = merged.select(*part).distinct().withColumn("part", F.struct(*part))
    outcome = F.when(F.col("bad").isNotNull(), "rejected").when(F.col("old").isNotNull(), "replaced").otherwise("added")
    new.join(faults, F.col("part").eqNullSafe(F.col("bad")), "left").join(old, F.col("part").eqNullSafe(F.col("old")), "left") \
        .select(*part, outcome.alias("outcome")).write.mode("overwrite").parquet(f"{root}/parts")
    parts = spark.read.parquet(f"{root}/parts")
    replace_parts(merged.join(parts.where("outcome != 'rejected'"), part, "left_semi"), table_path)
    return parts


def run_ingest(spark: SparkSession, lines: DataFrame, pages: DataFrame, root: str,
               contract: quality.Contract = quality.DEFAULT_CONTRACT) -> IngestResult:
    """The whole ingest job from tables of lines and logged pages; see the module docstring for what it writes below ``root``."""
    return _publish(spark, read_sources(lines, api.flatten_api_records(pages), API_KEY, API_ORDER), root, contract)


def ingest_folder_and_api(spark: SparkSession, folder: str, resources: list[str], fetcher: Fetcher, log_path: str, root: str,
                          contract: quality.Contract = quality.DEFAULT_CONTRACT, **paging) -> IngestResult:
    """The whole ingest job from its real inputs: a folder of extract files and the datastore API.

    The API is paged into the log at ``log_path``, from where an earlier run stopped.  A file that
    cannot be read, or a page that keeps failing, fails the job before anything is published.
    ``paging`` are settings of ``page_resources``.
    """
    lines = read_csv_folder(spark, folder)
    page_resources(spark, resources, fetcher, log_path, **paging)
    records = placed_records(spark.read.schema(API_PAGES_SCHEMA).parquet(log_path).where(F.col("resource_id").isin(resources)))
    return _publish(spark, read_sources(lines, records, PLACE_ORDER, PLACE_ORDER), root, contract)


def placed_records(log: DataFrame) -> DataFrame:
    """Raw readings of the pager's log: resource_id, place (a record's offset in its resource), record_id and the eight raw fields."""
    records = api.flatten_api_records(log, follow="none")
    return records.select("resource_id", (F.col("request_offset") + F.col("position")).alias("place"), "record_id", *RAW_FIELDS)


def _publish(spark: SparkSession, found: Sources, root: str, contract: quality.Contract) -> IngestResult:
    found.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    found.stage_rows().write.mode("overwrite").parquet(f"{root}/stage_row_counts")
    quality.failure_cases(found.merged, contract).write.mode("overwrite").parquet(f"{root}/failure_cases")
    table = VersionedTable(spark, f"{root}/table")
    status, rows, violations = publish_if_valid(found.merged, table, contract)
    return IngestResult(status, rows, violations, found.merged, table.current_path())


# --- jobs taking (spark, tables_dir) ------------------------------------------------

def _lines(spark, tables_dir):
    return tables.read_csv_lines(spark, tables_dir)


def _pages(spark, tables_dir):
    return tables.read_api_pages(spark, tables_dir)


def _sources(spark, tables_dir) -> Sources:
    return read_sources(_lines(spark, tables_dir), api.flatten_api_records(_pages(spark, tables_dir)), API_KEY, API_ORDER)


def parse_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings of every extract file, fields mapped by each file's header."""
    return csv.parse_csv_lines(_lines(spark, tables_dir))


def quarantine_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable data lines of the extract files with the reason."""
    return csv.quarantine_csv_lines(_lines(spark, tables_dir))


def flatten_api_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings of the logged API pages along the offset chain."""
    return api.flatten_api_records(_pages(spark, tables_dir))


def typed_csv_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, typed CSV readings."""
    return typed_readings(csv.parse_csv_lines(_lines(spark, tables_dir)), CSV_KEY)


def typed_api_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, typed API readings."""
    return typed_readings(api.flatten_api_records(_pages(spark, tables_dir)), API_KEY)


def latest_set_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last name of each set id per source, in input order."""
    csv_names = latest_set_names(
        typed_readings_with_flags(csv.parse_csv_lines(_lines(spark, tables_dir)), CSV_KEY), CSV_ORDER)
    api_names = latest_set_names(
        typed_readings_with_flags(api.flatten_api_records(_pages(spark, tables_dir)), API_KEY), API_ORDER)
    return csv_names.select(F.lit("csv").alias("source"), "set_id", "set_name").unionByName(
        api_names.select(F.lit("api").alias("source"), "set_id", "set_name"))


def standardize_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV readings pivoted to wide rows."""
    return csv_wide(_lines(spark, tables_dir))


def standardize_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API readings pivoted to wide rows."""
    return api_wide(_pages(spark, tables_dir))


def merge_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV and API wide rows merged, API first, then highest tax id."""
    return merge.merge_sources(csv_wide(_lines(spark, tables_dir)), api_wide(_pages(spark, tables_dir)))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per ingest stage."""
    return _sources(spark, tables_dir).stage_rows()


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per contract rule of the merged table."""
    return quality.validate_contract(merge_sources(spark, tables_dir))


def failure_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract violation of the merged table."""
    return quality.failure_cases(merge_sources(spark, tables_dir))


def publish_if_valid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the merged table when valid; one status row (status, rows, violations)."""
    merged = store(merge_sources(spark, tables_dir), "merged")
    table = VersionedTable(spark, work_path(spark, "published"))
    status, rows, violations = publish_if_valid(merged, table)
    return spark.createDataFrame([(status, rows, violations)], "status string, rows bigint, violations bigint")


def unified_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ingest job; returns the merged rows it publishes (or would publish)."""
    result = run_ingest(spark, _lines(spark, tables_dir), _pages(spark, tables_dir), work_path(spark, "ingest"))
    return result.merged


def source_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distributor and year, keys only in the CSV, only in the API, in both, and replaced."""
    return merge.source_overlap_report(csv_wide(_lines(spark, tables_dir)), api_wide(_pages(spark, tables_dir)))


def tax_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys reported under more than one tax id within one source."""
    return merge.tax_id_conflicts(csv_wide(_lines(spark, tables_dir)), "csv").unionByName(
        merge.tax_id_conflicts(api_wide(_pages(spark, tables_dir)), "api"))


def worst_sets_dec_2020(spark: SparkSession, tables_dir: str, year: int = 2020, indicator: str = "DEC",
                        k: int = TOP_K) -> DataFrame:
    """The k worst sets on DEC in 2020 for every distributor, straight from the raw sources."""
    merged = merge_sources(spark, tables_dir).where(F.col("year") == year)
    means = sets.set_means(merged).where(F.col("indicator") == indicator)
    top = sets.top_worst_sets(means, k)
    return top.select("distributor", "rank_worst", "set_id", "set_name", F.col("mean_value").alias("mean_dec"))


def dropped_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of both sources that cleaning leaves out of the wide table, with the fields at fault."""
    csv_raw, api_raw = csv.parse_csv_lines(_lines(spark, tables_dir)), api.flatten_api_records(_pages(spark, tables_dir))
    return revisions.dropped_readings(csv_raw, "csv", "file_name", F.col("line_no")).unionByName(
        revisions.dropped_readings(api_raw, "api", "resource_id", F.col("request_offset") + F.col("position")))


def revised_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings reported again with another value, per source."""
    csv_raw, api_raw = csv.parse_csv_lines(_lines(spark, tables_dir)), api.flatten_api_records(_pages(spark, tables_dir))
    return revisions.revised_readings(csv_raw, "csv", CSV_ORDER).unionByName(revisions.revised_readings(api_raw, "api", API_ORDER))


def overwrite_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What publishing today's merged table over the stored one would add, remove, change and leave."""
    return revisions.overwrite_preview(merge_sources(spark, tables_dir), tables.read_published(spark, tables_dir))


def extra_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported indicators beyond the core four, such as DMIC, which the merged table has no columns for."""
    found = _sources(spark, tables_dir)
    return merge.extra_indicators(found.merged, found.api_wide, found.readings)


def values_lost_to_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV values that the API's whole rows replace, corrections apart from values that the API never reported."""
    found = _sources(spark, tables_dir)
    return merge.values_lost_to_api(found.csv_wide, found.api_wide, found.readings)


def publish_valid_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the merged table distributor by distributor and year by year; returns the stored table after it."""
    path = work_path(spark, "published-parts")
    write_partitioned(tables.read_published(spark, tables_dir), path)
    publish_parts(store(merge_sources(spark, tables_dir), "merged"), path, work_path(spark, "part-reports"))
    return read_partitioned(spark, path)
