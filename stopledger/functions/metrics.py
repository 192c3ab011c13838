"""Expressions for rates, health statuses and report formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopledger.functions import ColumnOrName, as_column

# Minimum success rates, in percent, for the "good" and "warning" statuses.
GOOD_THRESHOLD = 95
WARNING_THRESHOLD = 80


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or 0 if ``denominator`` is 0."""
    return F.coalesce(
        F.try_divide(as_column(numerator) * 100.0, denominator), F.lit(0.0)
    )


def health_status(
    successes: ColumnOrName,
    attempts: ColumnOrName,
    good_threshold: int = GOOD_THRESHOLD,
    warning_threshold: int = WARNING_THRESHOLD,
) -> Column:
    """Classify a success rate as ``good``, ``warning`` or ``danger``. Integer math keeps threshold checks exact."""
    scaled_successes = as_column(successes) * 100
    attempts = F.greatest(attempts, F.lit(1))
    return (
        F.when(scaled_successes >= attempts * good_threshold, "good")
        .when(scaled_successes >= attempts * warning_threshold, "warning")
        .otherwise("danger")
    )


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a percentage to one decimal place, e.g. ``58.8%``. Decimal arithmetic ensures half-up rounding."""
    percentage = F.try_divide(
        (as_column(numerator) * 100).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(18,0)"),
    )
    return F.concat(
        F.coalesce(percentage, F.lit(0)).cast("decimal(20,1)").cast("string"),
        F.lit("%"),
    )


def format_progress(completed: ColumnOrName, total: ColumnOrName) -> Column:
    """Progress like ``20/34 (58.8%)``."""
    return F.format_string(
        "%d/%d (%s)", completed, total, format_percent(completed, total)
    )


def format_signed_count(count: ColumnOrName) -> Column:
    """Format a count with a sign and thousands separators, e.g. ``+1,204``."""
    return F.when(as_column(count).isNotNull(), F.format_string("%+,d", count))


def format_name_change(
    code: ColumnOrName, old_name: ColumnOrName, new_name: ColumnOrName
) -> Column:
    """Format a name change, e.g. ``00742: 'Elm Ctr' -> 'Elm Centre'``. Null names are shown as empty strings."""
    return F.format_string(
        "%s: '%s' -> '%s'",
        code,
        F.coalesce(old_name, F.lit("")),
        F.coalesce(new_name, F.lit("")),
    )


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
