"""What an ingest leaves out, averages away or replaces: reports for those who feed the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from continuum.config import CORE_INDICATORS, PIVOT_KEY, WIDE_KEY
from continuum.functions.aggregates import exact_mean
from continuum.operators.readings import TYPED_COLUMNS, complete_readings, typed_readings

RAW_TEXTS = {"AnoIndice": "raw_year", "NumPeriodoIndice": "raw_month", "VlrIndiceEnviado": "raw_value"}


def dropped_readings(raw: DataFrame, source: str, origin: str, place: F.Column) -> DataFrame:
    """Readings of one source that lack a field or hold an unreadable one, with the names of those fields.

    ``raw_year``, ``raw_month`` and ``raw_value`` are the texts as given, to tell why they failed.
    """
    located = raw.withColumns({"origin": F.col(origin), "place": place.cast("long")})
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in TYPED_COLUMNS]))
    return (typed_readings(located, ["origin", "place", *RAW_TEXTS]).withColumn("missing", missing).where(F.size("missing") > 0)
            .select(F.lit(source).alias("source"), "origin", "place", "missing", *[F.col(c).alias(name) for c, name in RAW_TEXTS.items()]))


def revised_readings(raw: DataFrame, source: str, order: list[str]) -> DataFrame:
    """Readings of one source that were reported again with another value, which the wide table averages.

    ``last_value`` is that of the last reading in the source's input ``order``.
    """
    typed = complete_readings(typed_readings(raw, order))
    return (typed.groupBy(*PIVOT_KEY, "indicator")
            .agg(F.count("*").alias("readings"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 exact_mean("value").alias("mean_value"), F.max_by("value", F.struct(*order)).alias("last_value"))
            .where("min_value < max_value").select(F.lit(source).alias("source"), "*"))


def overwrite_preview(new: DataFrame, stored: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per distributor and year, how many keys replacing ``stored`` by ``new`` would add, remove, change or leave.

    Repeated stored rows of a key count once; the key is unchanged if any of them equals the new row.
    """
    compared = ["tax_id", "set_name", *CORE_INDICATORS]
    ours = new.select(*WIDE_KEY, F.struct(*compared).alias("new"))
    theirs = stored.select(*WIDE_KEY, F.struct(*compared).alias("old"))
    same = (F.col("new.tax_id") == F.col("old.tax_id")) & (F.col("new.set_name") == F.col("old.set_name"))
    for name in CORE_INDICATORS:
        same = same & (F.abs(F.col(f"new.{name}") - F.col(f"old.{name}")) < tolerance)
    keys = ours.join(theirs, WIDE_KEY, "full").groupBy(*WIDE_KEY).agg(
        F.bool_or(F.col("new").isNotNull()).alias("is_new"), F.bool_or(F.col("old").isNotNull()).alias("is_stored"),
        F.bool_or(F.coalesce(same, F.lit(False))).alias("is_same"))
    both = F.col("is_new") & F.col("is_stored")
    return keys.groupBy("distributor", "year").agg(
        F.count_if(~F.col("is_stored")).alias("added"), F.count_if(~F.col("is_new")).alias("removed"),
        F.count_if(both & ~F.col("is_same")).alias("changed"), F.count_if(both & F.col("is_same")).alias("unchanged"))
