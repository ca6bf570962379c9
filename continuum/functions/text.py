"""Text cleaning.

Spark's one-argument ``trim`` removes only spaces, while the extracts also carry tabs
and no-break spaces.  These helpers strip every Unicode white-space character with
``btrim`` over an explicit character set (no regular expression per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: the C0 blanks and separators, space, NEL,
# no-break space, ogham space, the U+2000..U+200A spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _plain_ends(c: Column) -> Column:
    """True when the text begins and ends with a visible ASCII character, so that nothing needs trimming."""
    last = F.substring(c, -1, 1)
    return (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")


def unicode_trim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space.

    Looking for each end in the character set costs far more than comparing two characters, which
    settles nearly all texts.
    """
    return F.when(_plain_ends(c), c).otherwise(F.btrim(c, F.lit(WHITESPACE_CHARS)))


def blank_to_null(c: Column) -> Column:
    """Null for text that is empty after trimming, else the text unchanged."""
    return F.when(~is_blank(c), c)


def is_blank(c: Column) -> Column:
    """True when the text is empty or only white space (null stays null)."""
    return F.length(unicode_trim(c)) == 0


def clean_text(c: Column) -> Column:
    """Cast to text, trim Unicode white space, and turn empty text into null."""
    trimmed = unicode_trim(c.cast("string"))
    return F.when(F.length(trimmed) > 0, trimmed)
