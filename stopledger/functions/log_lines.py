"""Expressions for parsing run log lines in the format ``time - logger - LEVEL - message``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopledger.functions.text import strip
from stopledger.functions.times import parse_iso_timestamp

SEPARATOR = " - "
LOG_ENTRY_PATTERN = r"(?s)\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - .*? - .*? - "
TIMING_PATTERN = r"(?s)\A(.+) completed in (\d+(?:\.\d+)?) seconds\z"
ERROR_LEVELS = ("ERROR", "CRITICAL")

# Maps each activity category to the regex that a message must match. The first match takes precedence.
ACTIVITY_CATEGORIES = {
    "completed": "completed successfully",
    "downloaded": "Downloaded",
    "changes": r"(?s)\A(?=.*Found).*(?:new|modified)",
    "corrected": "Corrected",
    "saved": "Saved",
    "other": "Found",
}
SUCCESS_CATEGORIES = ("completed", "corrected")


def parse_log_line(line: Column) -> dict[str, Column]:
    """Parse a line into named fields. ``logged_at`` is null unless the line is a valid log entry."""
    fields = F.split(line, SEPARATOR, 4)
    time_text = F.substring_index(line, SEPARATOR, 1)
    return {
        "logged_at": F.when(
            line.rlike(LOG_ENTRY_PATTERN),
            parse_iso_timestamp(F.replace(time_text, F.lit(","), F.lit("."))),
        ),
        "time_text": time_text,
        "logger": F.get(fields, 1),
        "level": F.get(fields, 2),
        "message": strip(F.get(fields, 3)),
    }


def activity_category(
    message: Column, categories: dict[str, str] = ACTIVITY_CATEGORIES
) -> Column:
    """Return the first category that matches the message, or null if none does."""
    return F.coalesce(
        *(
            F.when(message.rlike(pattern), category)
            for category, pattern in categories.items()
        )
    )


def activity_type(category: Column) -> Column:
    """Map a category to its display style for monitoring: ``success`` or ``info``."""
    return F.when(category.isin(*SUCCESS_CATEGORIES), "success").otherwise("info")


def extract_stage_name(message: Column) -> Column:
    """Extract the stage name from a timing message, dropping any details in parentheses."""
    return F.substring_index(F.regexp_extract(message, TIMING_PATTERN, 1), " (", 1)


def extract_duration_seconds(message: Column) -> Column:
    """Extract the duration from ``STAGE completed in N seconds``. Other messages return null."""
    return F.when(
        message.rlike(TIMING_PATTERN),
        F.regexp_extract(message, TIMING_PATTERN, 2).try_cast("double"),
    )
