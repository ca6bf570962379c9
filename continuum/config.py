"""Names, schemas and contract bounds shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The four core continuity indicators: outage duration (D) and frequency (F),
# collective (EC) or individual (IC).  Higher values are worse.
CORE_INDICATORS = ["DEC", "FEC", "DIC", "FIC"]

# Field names of the regulator's raw extract, in their usual file order.
RAW_FIELDS = [
    "SigAgente",
    "NumCNPJ",
    "IdeConjUndConsumidoras",
    "DscConjUndConsumidoras",
    "AnoIndice",
    "NumPeriodoIndice",
    "VlrIndiceEnviado",
    "SigIndicador",
]

# Raw field -> canonical column name.
RAW_TO_CANONICAL = {
    "SigAgente": "distributor",
    "NumCNPJ": "tax_id",
    "IdeConjUndConsumidoras": "set_id",
    "DscConjUndConsumidoras": "set_name",
    "AnoIndice": "year",
    "NumPeriodoIndice": "month",
    "VlrIndiceEnviado": "value",
    "SigIndicador": "indicator",
}

# Wide fact table: one row per (distributor, tax id, set, year, month).
WIDE_COLUMNS = [
    "distributor", "tax_id", "set_id", "year", "month",
    "DEC", "FEC", "DIC", "FIC", "set_name",
]
WIDE_SCHEMA = T.StructType([
    T.StructField("distributor", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("set_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("DEC", T.DoubleType()),
    T.StructField("FEC", T.DoubleType()),
    T.StructField("DIC", T.DoubleType()),
    T.StructField("FIC", T.DoubleType()),
    T.StructField("set_name", T.StringType()),
])

# Merge / dedup key of the wide table.
WIDE_KEY = ["distributor", "set_id", "year", "month"]
# Pivot key of one source's wide rows.
PIVOT_KEY = ["distributor", "tax_id", "set_id", "year", "month"]
# Stored layout: partition directories, year first.
PARTITION_COLUMNS = ["year", "distributor"]

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

API_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("request_offset", T.LongType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SCENARIO_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("distributor", T.StringType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("candidate", T.DoubleType()),
])

# Data contract of the published table.
VALID_YEAR_RANGE = (2000, 2025)
NON_NEGATIVE_COLUMNS = list(CORE_INDICATORS)

# Anomaly and forecast defaults.
ZSCORE_EPSILON = 1e-6
ANOMALY_THRESHOLD = 2.5
MIN_FORECAST_MONTHS = 24

# Fewest monthly values on either side of a lasting change.
MIN_LEVEL_MONTHS = 12
FORECAST_STEPS = 12
SEASON = 12
Z_95 = 1.959964
TOP_K = 20

# Label given to a set whose name is unknown.
UNKNOWN_SET_NAME = "Não identificado"
