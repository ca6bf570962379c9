"""Fixed two-decimal text for the overview page.

``format_number`` rounds the exact binary value half-to-even (0.125 -> '0.12',
2.675 -> '2.67'), unlike ``format_string('%.2f')`` which rounds half-up on the
shortest decimal form.  Grouping commas are removed and negative zero prints '0.00'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(c: Column) -> Column:
    normalized = c + F.lit(0.0)  # turns -0.0 into 0.0
    return F.replace(F.format_number(normalized, 2), F.lit(","), F.lit(""))
