"""Column expressions used across the jobs; all run inside the JVM (no Python UDFs)."""

from continuum.functions.text import blank_to_null, clean_text, is_blank, unicode_trim
from continuum.functions.numbers import parse_decimal_comma, parse_whole_number
from continuum.functions.dates import month_start, months_apart
from continuum.functions.formatting import two_decimals

__all__ = [
    "blank_to_null", "clean_text", "is_blank", "unicode_trim",
    "parse_decimal_comma", "parse_whole_number",
    "month_start", "months_apart", "two_decimals",
]
