"""Raw lines of the semicolon-separated extract files -> raw readings.

The extract folder is modelled as a lines table ``(file_name, line_no, line)``.  Line 1
of each file is its header; files may order the eight raw fields differently, lack one
or add others, so fields are mapped by each file's own header names.  A line splits on
``;`` outside double quotes; a quoted field loses its quotes and ``""`` becomes ``"``.

A data line whose field count differs from its header's, or that ends inside an open
quote, is not a record: it goes to the quarantine output with a reason instead of
failing (or silently dropping) the whole file.  Blank lines are skipped.

Scale: the header table has one small row per file and is joined back on
``file_name``; adaptive execution broadcasts it when it is small and otherwise plans a
shuffle join, so no file or distributor is gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from continuum.config import RAW_FIELDS
from continuum.functions.text import is_blank, unicode_trim

# A semicolon followed by an even number of double quotes up to the end of the line
# lies outside any quoted field.
SPLIT_OUTSIDE_QUOTES = r';(?=(?:[^"]*"[^"]*")*[^"]*$)'

REASON_UNCLOSED_QUOTE = "unclosed_quote"
REASON_FIELD_COUNT = "field_count"


def _unquote(field: Column) -> Column:
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of the line's fields, split on ';' outside quotes and unquoted.

    Lines without a double quote (nearly all of them) take a plain split; only quoted
    lines pay for the quote-aware pattern.
    """
    quoted = F.transform(F.split(line, SPLIT_OUTSIDE_QUOTES, -1), _unquote)
    return F.when(F.instr(line, '"') == 0, F.split(line, ";", -1)).otherwise(quoted)


def has_unclosed_quote(line: Column) -> Column:
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return (quotes % 2) == 1


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: field count of its header and each raw field's 1-based position (0 if absent)."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(split_fields(F.regexp_replace("line", "^﻿", "")), lambda f: unicode_trim(f)).alias("names"),
    )
    return header.select(
        "file_name",
        F.size("names").alias("header_fields"),
        *[F.array_position("names", F.lit(name)).cast("int").alias(f"pos_{name}") for name in RAW_FIELDS],
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its fields, header positions and quarantine reason (null if readable)."""
    data = lines.where((F.col("line_no") > 1) & ~is_blank(F.col("line")))
    joined = data.join(file_headers(lines), "file_name", "left").withColumn("fields", split_fields(F.col("line")))
    reason = (
        F.when(has_unclosed_quote(F.col("line")), F.lit(REASON_UNCLOSED_QUOTE))
        .when(F.col("header_fields").isNull() | (F.size("fields") != F.col("header_fields")), F.lit(REASON_FIELD_COUNT))
    )
    return joined.withColumn("reason", reason)


def with_raw_fields(classified: DataFrame) -> DataFrame:
    """Add the eight raw fields, null where the header lacks one."""
    return classified.withColumns({name: F.get(F.col("fields"), F.col(f"pos_{name}") - 1) for name in RAW_FIELDS})


def readings_from_classified(classified: DataFrame) -> DataFrame:
    return with_raw_fields(classified.where(F.col("reason").isNull())).select("file_name", "line_no", *RAW_FIELDS)


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Raw readings: file_name, line_no and the eight raw fields as written (null when the header lacks one)."""
    return readings_from_classified(classify_lines(lines))


def quarantine_csv_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be read as records, with reason 'unclosed_quote' or 'field_count'."""
    return quarantine_from_classified(classify_lines(lines))
