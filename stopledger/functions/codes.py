"""Expressions for stop codes, zero-padded keys that spreadsheets and type inference often coerce to numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopledger.functions import ColumnOrName, as_column
from stopledger.functions.text import parse_decimal

CODE_WIDTH = 5
MAX_EXACT_DOUBLE_DIGITS = 15


def normalize_code(code: ColumnOrName, width: int = CODE_WIDTH) -> Column:
    """Parse a code as a number, truncate it toward zero and zero-pad it to at least ``width`` characters.

    ``742``, ``" 742 "`` and ``"742.9"`` all become ``00742``. Non-decimal strings and magnitudes of 2**63 or more
    return null. Codes that are already normalized, which is nearly all of them, skip the conversion.
    """
    text = as_column(code).cast("string")
    normalized_pattern = (
        rf"\A(?=\d{{{width},{MAX_EXACT_DOUBLE_DIGITS}}}\z)(?:[1-9]|\d{{{width}}}\z)"
    )
    number = parse_decimal(text)
    converted = F.when(
        F.abs(number) < 2.0**63,
        F.format_string(f"%0{width}d", number.try_cast("bigint")),
    )
    if width > MAX_EXACT_DOUBLE_DIGITS:
        return converted
    return F.when(text.rlike(normalized_pattern), text).otherwise(converted)


def has_code_format(text: ColumnOrName, width: int = CODE_WIDTH) -> Column:
    """Return whether the text is exactly ``width`` ASCII digits."""
    return as_column(text).rlike(rf"\A\d{{{width}}}\z")
