"""Column expressions for cleaning hand-edited text and formatting binary values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. This excludes the byte-order mark.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_to_null(column: Column | str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(column, F.lit(WHITE_SPACE)), F.lit(""))


def to_lower_hex(column: Column | str) -> Column:
    """Format bytes as lowercase hex, as block explorers do for hashes, policies and token names."""
    return F.lower(F.hex(column))
