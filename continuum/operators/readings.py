"""Cleaning, naming and pivoting raw readings into wide monthly rows.

Every step is a column expression or an aggregation with map-side partial
aggregation, so hot distributors or shared set ids never gather in a single task:

* ``typed_readings``: trims texts, parses decimal-comma values and whole-number
  years and months (failures become null, no row is dropped);
* ``latest_set_names``: the last name seen for each set id in input order;
* ``standardize``: one wide row per (distributor, tax id, set, year, month) with the
  mean of each core indicator (0.0 when not reported), labelled with the set's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from continuum.config import CORE_INDICATORS, PIVOT_KEY, UNKNOWN_SET_NAME, WIDE_COLUMNS
from continuum.functions.aggregates import exact_part, rest_part
from continuum.functions.numbers import parse_decimal_comma, parse_whole_number
from continuum.functions.text import clean_text, unicode_trim
from continuum.session import store

TYPED_COLUMNS = ["distributor", "tax_id", "set_id", "set_name", "year", "month", "value", "indicator"]

# Input order of each source, used to decide which set name is the last one.
CSV_ORDER = ["file_name", "line_no"]
API_ORDER = ["request_offset", "position", "resource_id"]
# Records of several resources by their place in each.
PLACE_ORDER = ["place", "resource_id"]
# The part of an order that counts rows within one file or page.
ROW_NUMBERS = {"line_no", "position", "place"}


def _present(c) -> F.Column:
    return F.coalesce(F.length(unicode_trim(c)), F.lit(0)) > 0


def typed_readings_with_flags(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Typed readings plus ``period_given``: year and month text are both non-empty after trimming."""
    return raw.select(
        *keep,
        clean_text(F.col("SigAgente")).alias("distributor"),
        clean_text(F.col("NumCNPJ")).alias("tax_id"),
        clean_text(F.col("IdeConjUndConsumidoras")).alias("set_id"),
        clean_text(F.col("DscConjUndConsumidoras")).alias("set_name"),
        parse_whole_number(F.col("AnoIndice")).alias("year"),
        parse_whole_number(F.col("NumPeriodoIndice")).alias("month"),
        parse_decimal_comma(F.col("VlrIndiceEnviado")).alias("value"),
        F.col("SigIndicador").alias("indicator"),
        (_present(F.col("AnoIndice")) & _present(F.col("NumPeriodoIndice"))).alias("period_given"),
    )


def typed_readings(raw: DataFrame, keep: list[str]) -> DataFrame:
    """One typed row per raw reading, keyed by the ``keep`` columns (for example file_name, line_no)."""
    return typed_readings_with_flags(raw, keep).drop("period_given")


def latest_set_names(typed_flagged: DataFrame, order: list[str]) -> DataFrame:
    """``(set_id, set_name)``: the name of the last eligible reading of each set id in ``order``."""
    return latest_names_in_order(typed_flagged, order).select("set_id", F.col("last.set_name").alias("set_name"))


def latest_names_in_order(typed_flagged: DataFrame, order: list[str]) -> DataFrame:
    """``(set_id, last)``: the place in ``order`` and name of the last eligible reading of each set id.

    Eligible readings have a value, indicator, distributor, set id and set name, and
    non-empty year and month text (whether or not they parse).  The match is on set id
    alone, across distributors.  A first step finds each name's last row within a file, page or
    resource; its results have a fixed width, so Spark hashes the readings and never sorts them.
    """
    eligible = typed_flagged.where(
        F.col("value").isNotNull() & F.col("indicator").isNotNull() & F.col("distributor").isNotNull()
        & F.col("set_id").isNotNull() & F.col("set_name").isNotNull() & F.col("period_given")
    )
    row = next(c for c in order if c in ROW_NUMBERS)
    rows = eligible.groupBy("set_id", "set_name", *[c for c in order if c != row]).agg(F.max(row).alias(row))
    return rows.groupBy("set_id").agg(F.max(F.struct(*order, "set_name")).alias("last"))


def complete_readings(typed: DataFrame) -> DataFrame:
    """Readings usable for the pivot: every key part, the value and the label present."""
    cond = F.lit(True)
    for c in TYPED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return typed.where(cond)


def standardize(typed_flagged: DataFrame, order: list[str], stored: bool = False) -> DataFrame:
    """Wide rows of one source: pivot of its complete readings, named by its latest set names.

    Names and wide rows both come from all readings, so these are stored first, unless they
    are read from a stored table already.  Each then scans the columns it needs; a filter
    on the wide rows' year reaches that scan, while names still come from all years.
    """
    if not stored:
        typed_flagged = store(typed_flagged, "readings")
    named = means_from_sums(reading_sums(typed_flagged)).join(latest_set_names(typed_flagged, order), "set_id", "left")
    return named.withColumn("set_name", F.coalesce(F.col("set_name"), F.lit(UNKNOWN_SET_NAME))).select(*WIDE_COLUMNS)


def reading_sums(typed: DataFrame) -> DataFrame:
    """Sum and count of each core indicator's complete readings, by pivot key; all of a fixed width."""
    values = {ind: F.when(F.col("indicator") == ind, F.col("value")) for ind in CORE_INDICATORS}
    return complete_readings(typed).groupBy(*PIVOT_KEY).agg(*[agg for ind, value in values.items() for agg in (
        F.sum(exact_part(value)).alias(f"sum_{ind}"), F.sum(rest_part(value)).alias(f"rest_{ind}"), F.count(value).alias(f"n_{ind}"))])


def add_sums(sums: DataFrame) -> DataFrame:
    """Sums of several batches added up by pivot key."""
    return sums.groupBy(*PIVOT_KEY).agg(*[
        F.sum(f"{part}_{ind}").cast(sums.schema[f"{part}_{ind}"].dataType).alias(f"{part}_{ind}")
        for ind in CORE_INDICATORS for part in ("sum", "rest", "n")])


def means_from_sums(sums: DataFrame) -> DataFrame:
    """The mean of each core indicator from its sums; 0.0 where there is no value."""
    return sums.select(*PIVOT_KEY, *[
        F.when(F.col(f"n_{ind}") > 0, (F.col(f"sum_{ind}") / F.col(f"n_{ind}")).cast("double") + F.col(f"rest_{ind}") / F.col(f"n_{ind}"))
        .otherwise(F.lit(0.0)).alias(ind) for ind in CORE_INDICATORS])
