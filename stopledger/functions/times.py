"""Expressions for dates and timezone-naive timestamps. Results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopledger.functions import ColumnOrName, as_column


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_iso_timestamp(iso_text: Column) -> Column:
    """Parse an ISO string as ``timestamp_ntz``, returning null for invalid dates or times."""
    return F.when(~iso_text.startswith("0000"), iso_text.try_cast("timestamp_ntz"))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def format_display_date(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's date as ``dd/MM/yyyy``."""
    return F.date_format(to_calendar_date(timestamp), "dd/MM/yyyy")


def format_run_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``. ``date_format`` would shift times in a session time zone's DST gap."""
    return F.translate(
        F.substring_index(as_column(timestamp).cast("string"), ".", 1), " -:", "_"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``. Dates are treated as midnight."""
    elapsed = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    return elapsed.cast("decimal(24,6)").cast("double")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch, interpreting the timestamp as UTC."""
    return F.floor(seconds_between(F.lit("1970-01-01"), timestamp))
