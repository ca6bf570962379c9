"""The data contract of the wide table and the checks built on it.

The contract: ``year`` within the valid range (inclusive), each core indicator at least
0 or null, ``distributor`` present, and the six contract columns present with their
types.  Every rule is counted in one aggregation pass; failure cases are produced by
one narrow ``inline`` per row, so no check gathers rows on one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from continuum.config import NON_NEGATIVE_COLUMNS, VALID_YEAR_RANGE, WIDE_COLUMNS, WIDE_KEY


@dataclass(frozen=True)
class Rule:
    name: str
    broken: Column
    failure_value: Column


@dataclass(frozen=True)
class Contract:
    year_range: tuple[int, int] = VALID_YEAR_RANGE
    non_negative: tuple[str, ...] = tuple(NON_NEGATIVE_COLUMNS)
    check_month: bool = False
    column_types: dict = field(default_factory=lambda: {
        "year": T.IntegerType(), "DEC": T.DoubleType(), "FEC": T.DoubleType(),
        "DIC": T.DoubleType(), "FIC": T.DoubleType(), "distributor": T.StringType(),
    })

    def rules(self) -> list[Rule]:
        lo, hi = self.year_range
        year = F.col("year")
        out = [Rule("year_range", ~F.coalesce(year.between(lo, hi), F.lit(False)), year.cast("double"))]
        for c in self.non_negative:
            out.append(Rule(f"{c}_non_negative", F.coalesce(F.col(c) < 0, F.lit(False)), F.col(c)))
        out.append(Rule("distributor_not_null", F.col("distributor").isNull(), F.lit(None).cast("double")))
        if self.check_month:
            month = F.col("month")
            out.append(Rule("month_range", ~F.coalesce(month.between(1, 12), F.lit(False)), month.cast("double")))
        return out


DEFAULT_CONTRACT = Contract()
AUDIT_CONTRACT = Contract(check_month=True)


def schema_problems(df: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> list[str]:
    """Contract columns that are missing or have another type (empty when the schema conforms)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in contract.column_types.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    return problems


def _counts_as_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    agg = df.agg(*[F.count_if(r.broken).alias(r.name) for r in rules])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.coalesce(F.col(r.name), F.lit(0)).cast("long").alias("violations"))
        for r in rules
    ]))
    return agg.select(stacked)


def validate_contract(df: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """One row per rule with its number of violating rows (all rules always present)."""
    problems = schema_problems(df, contract)
    if problems:
        raise ValueError("table does not match the contract: " + "; ".join(problems))
    return _counts_as_rows(df, contract.rules())


def failure_cases(df: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """One row per (row, broken rule) with the row's key and the offending value."""
    cases = F.filter(
        F.array(*[
            F.struct(r.broken.alias("broken"), F.lit(r.name).alias("rule"), r.failure_value.alias("failure_value"))
            for r in contract.rules()
        ]),
        lambda s: s["broken"],
    )
    return df.select(*WIDE_KEY, F.inline(cases)).select(*WIDE_KEY, "rule", "failure_value")


def audit_published(stored: DataFrame, contract: Contract = AUDIT_CONTRACT) -> DataFrame:
    """Contract rules plus month range and ``duplicate_key`` (rows whose key occurs more than once)."""
    rules = _counts_as_rows(stored, contract.rules())
    per_key = stored.groupBy(*WIDE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    dup = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("copies") > 1, F.col("copies"))), F.lit(0)).cast("long").alias("violations")
    ).select(F.lit("duplicate_key").alias("rule"), "violations")
    return rules.unionByName(dup)


def duplicate_keys_report(stored: DataFrame) -> DataFrame:
    """Keys stored in more than one row: copies (rows) and versions (distinct rows, nulls equal)."""
    versions = stored.groupBy(*WIDE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*WIDE_KEY).agg(
        F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions")
    )
    return per_key.where(F.col("copies") > 1)


def set_name_conflicts(stored: DataFrame) -> DataFrame:
    """(distributor, set_id) carrying more than one distinct set name, names sorted by code point."""
    names = stored.select("distributor", "set_id", "set_name").distinct()
    grouped = names.groupBy("distributor", "set_id").agg(F.array_sort(F.collect_list("set_name")).alias("names"))
    return grouped.where(F.size("names") > 1).select(
        "distributor", "set_id", "names", F.size("names").cast("int").alias("n_names")
    )
