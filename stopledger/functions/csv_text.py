"""Expressions for CSV content in a string column: comma-delimited, LF or CRLF, with quotes escaped by doubling.

``from_csv`` is unsuitable here because it parses one record at a time and assumes one column order for all files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopledger.functions import ColumnOrName, as_column

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?=[^\n]))*+'
UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?=\r?\n)'
RECORD_PATTERN = rf"{UNQUOTED_LINE_PATTERN}|{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
# A quote opens a quoted section only at the start of a field or immediately after a closing quote.
QUOTED_PARTS_PATTERN = r'(?:"[^"]*+")*+'
UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:{QUOTED_PARTS_PATTERN}(?!")[^,]*+,)*+{QUOTED_PARTS_PATTERN}"'
)


def split_csv_records(content: ColumnOrName) -> Column:
    """Split CSV content into raw records, starting with the header. Empty lines are skipped."""
    return F.array_remove(
        F.regexp_extract_all(
            F.ltrim(content, F.lit(BYTE_ORDER_MARK)), F.lit(RECORD_PATTERN), 0
        ),
        "",
    )


def parse_csv_header(content: ColumnOrName) -> Column:
    """Return the column names without parsing the rest of the file."""
    header = F.regexp_extract(
        content, rf"\A{BYTE_ORDER_MARK}*+(?:\r?\n)*+({RECORD_PATTERN})", 1
    )
    return F.transform(csv_fields(header), csv_value)


def csv_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def csv_value(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, return null."""
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field, meaning its record continues on the next line."""
    prefixed_line = F.concat(F.lit('"'), line) if begins_in_quotes else line
    return F.when(
        line.contains('"'), prefixed_line.rlike(UNCLOSED_QUOTE_PATTERN)
    ).otherwise(begins_in_quotes)


def format_csv_record(*values: ColumnOrName) -> Column:
    """Format the values as one CSV record, quoting only where needed. Nulls become empty fields."""

    def format_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(
            F.coalesce(text, F.lit(""))
        )

    return F.concat_ws(
        ",", *(format_field(as_column(value).cast("string")) for value in values)
    )
