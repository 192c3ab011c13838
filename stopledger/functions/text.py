"""Text cleaning that handles Unicode whitespace. Spark's ``trim`` removes only the ASCII space."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopledger.functions import ColumnOrName

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_not_blank(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character. Null returns false."""
    return F.coalesce(F.rlike(text, F.lit(r"\P{IsWhite_Space}")), F.lit(False))


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip the text, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split the text on whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def remove_whitespace(text: ColumnOrName) -> Column:
    """Remove all whitespace from the text."""
    return F.regexp_replace(text, WHITESPACE_PATTERN, "")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def distinct_items(items: ColumnOrName) -> Column:
    """Strip an array's items, drop blanks and deduplicate, keeping the first occurrence of each."""
    return F.array_distinct(F.array_remove(F.transform(items, strip), ""))


def split_comma_list(text: ColumnOrName) -> Column:
    """Split a comma-separated list into distinct items, preserving order."""
    return distinct_items(F.split(text, ","))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal literal, or return null. A plain cast would also accept ``12d``, ``0x1p3`` and ``nan``."""
    literal = strip(text)
    return F.when(literal.rlike(DECIMAL_PATTERN), literal.try_cast("double"))
