"""Lenient number parsing for the raw extract fields.

Values use a decimal comma (``1,25``, ``,25``).  Anything that is not a plain decimal
number (optional sign, digits, at most one point) becomes null, which also rejects the
tokens that Spark's own cast would accept (``NaN``, ``Infinity``, ``1d``, ``1e3``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from continuum.functions.text import unicode_trim

PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
WHOLE_DECIMAL = r"^[+-]?([0-9]+\.?0*|\.0+)$"


def parse_decimal_comma(c: Column) -> Column:
    """Replace every ',' with '.', then read a plain decimal number; else null."""
    text = F.replace(unicode_trim(c.cast("string")), F.lit(","), F.lit("."))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def parse_whole_number(c: Column) -> Column:
    """Read a plain decimal number and keep it only when it is whole ('2019.0' -> 2019)."""
    text = unicode_trim(c.cast("string"))
    return F.when(text.rlike(WHOLE_DECIMAL), text.try_cast("double").try_cast("int"))
