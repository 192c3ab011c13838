"""Analyze run logs stored as a table of lines (``run_id``, ``line_no``, ``line``). Redelivered lines count once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions import log_lines, alias_columns
from stopledger.functions.log_lines import ACTIVITY_CATEGORIES, ERROR_LEVELS
from stopledger.functions.text import ascii_lower
from stopledger.functions.times import to_calendar_date, seconds_between
from stopledger.operators.filters import with_non_null_column
from stopledger.operators.ranking import get_top_n_per_group
from stopledger.operators.sequences import ROWS_PER_STEP, OrderedGroups

LINE_KEY = ("run_id", "line_no")
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_ACCURACY = 1_000


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed log entry fields to every line. ``logged_at`` is null for lines that are not entries."""
    return lines.withColumns(log_lines.parse_log_line(F.col("line")))


def get_log_entries(lines: DataFrame) -> DataFrame:
    """Return the lines that parse as log entries, with their fields. Duplicates are kept."""
    fields = log_lines.parse_log_line(F.col("line"))
    return with_non_null_column(
        lines, "logged_at", fields.pop("logged_at")
    ).withColumns(fields)


def get_unparsed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not entries: tracebacks, blank or truncated lines, and those with invalid timestamps."""
    return (
        parse_log_lines(lines)
        .filter(F.col("logged_at").isNull())
        .select(*LINE_KEY, "line")
        .distinct()
    )


def extract_activities(
    lines: DataFrame, categories: dict[str, str] = ACTIVITY_CATEGORIES
) -> DataFrame:
    """Return INFO entries that match an activity category, with ``category`` and ``type``. Duplicates are kept."""
    category = F.when(
        F.col("level") == "INFO",
        log_lines.activity_category(F.col("message"), categories),
    )
    return (
        with_non_null_column(get_log_entries(lines), "category", category)
        .select(*LINE_KEY, "logged_at", "time_text", "message", "category")
        .withColumn("type", log_lines.activity_type(F.col("category")))
    )


def get_latest_activities(lines: DataFrame, limit: int) -> DataFrame:
    """Return each run's last ``limit`` activities, with a 1-based ``position`` in line order."""
    latest = get_top_n_per_group(
        extract_activities(lines).distinct(), ["run_id"], [F.desc("line_no")], limit
    )
    return latest.withColumn(
        "position", F.row_number().over(Window.partitionBy("run_id").orderBy("line_no"))
    )


def summarize_run_outcomes(lines: DataFrame) -> DataFrame:
    """Summarize each run's start time, end time and outcome: ``completed``, ``failed`` or ``interrupted``."""
    level = F.when(F.col("logged_at").isNotNull(), F.col("level"))
    flags = {
        "is_warning": level == "WARNING",
        "is_error": level.isin(*ERROR_LEVELS),
        "is_completion": (level == "INFO")
        & ascii_lower("message").rlike(ACTIVITY_CATEGORIES["completed"]),
    }
    flagged = (
        parse_log_lines(lines)
        .select(*LINE_KEY, "logged_at", *alias_columns(flags))
        .distinct()
    )
    ends_in_error = F.max_by(
        "is_error", F.when(F.col("logged_at").isNotNull(), F.col("line_no"))
    )
    outcome = (
        F.when(F.bool_or("is_completion"), "completed")
        .when(ends_in_error, "failed")
        .otherwise("interrupted")
    )
    return flagged.groupBy("run_id").agg(
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        seconds_between(F.min("logged_at"), F.max("logged_at")).alias(
            "duration_seconds"
        ),
        F.count("logged_at").alias("entries"),
        F.count_if("is_warning").alias("warnings"),
        F.count_if("is_error").alias("errors"),
        outcome.alias("outcome"),
    )


def extract_timings(lines: DataFrame) -> DataFrame:
    """Extract ``stage``, ``seconds`` and ``log_date`` from each timer entry."""
    candidates = get_log_entries(lines.filter(F.col("line").contains(" seconds")))
    timer_entries = with_non_null_column(
        candidates, "seconds", log_lines.extract_duration_seconds(F.col("message"))
    )
    columns = {
        "log_date": to_calendar_date("logged_at"),
        "stage": log_lines.extract_stage_name(F.col("message")),
    }
    return timer_entries.select(
        *LINE_KEY, "seconds", *alias_columns(columns)
    ).distinct()


def aggregate_daily_timings(lines: DataFrame) -> DataFrame:
    """Aggregate execution counts, distinct runs and durations by date and stage."""
    aggregates = {
        "timings": F.count("*"),
        "runs": F.count_distinct("run_id"),
        "total_seconds": F.sum("seconds"),
        "mean_seconds": F.avg("seconds"),
        "max_seconds": F.max("seconds"),
    }
    return (
        extract_timings(lines)
        .groupBy("log_date", "stage")
        .agg(*alias_columns(aggregates))
    )


def compute_timing_quantiles(lines: DataFrame) -> DataFrame:
    """Approximate each stage's p50, p95 and p99 durations, as observed values with a rank error of at most 0.1%."""
    estimates = F.percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = {name: estimates[index] for index, name in enumerate(QUANTILES)}
    return (
        extract_timings(lines)
        .groupBy("stage")
        .agg(F.count("*").alias("timings"), *alias_columns(quantiles))
    )


def extract_error_records(
    lines: DataFrame, lines_per_slice: int = ROWS_PER_STEP
) -> DataFrame:
    """Return each ERROR or CRITICAL entry, with its continuation lines up to the next entry as ``detail``."""
    is_entry = F.col("logged_at").isNotNull()
    # Non-error entries only mark the end of a traceback, so drop their text before the shuffle.
    columns = {
        "error": F.when(
            is_entry & F.col("level").isin(*ERROR_LEVELS),
            F.struct("logged_at", "level", "message"),
        ),
        "trace": F.when(~is_entry, F.coalesce("line", F.lit(""))),
    }
    projected = (
        parse_log_lines(lines).select(*LINE_KEY, *alias_columns(columns)).distinct()
    )

    error, trace = F.col("error"), F.col("trace")
    entry = F.when(
        trace.isNull(), F.struct("line_no", error.isNotNull().alias("is_error"))
    )
    with_previous_entry = OrderedGroups.by_step(
        projected, ["run_id"], "line_no", lines_per_slice
    ).with_preceding(above=entry)
    belongs_to_error = error.isNotNull() | (trace.isNotNull() & F.col("above.is_error"))
    error_line_no = F.when(error.isNotNull(), F.col("line_no")).otherwise(
        F.col("above.line_no")
    )
    traces = F.sort_array(
        F.collect_list(F.when(trace.isNotNull(), F.struct("line_no", trace)))
    )
    records = (
        with_previous_entry.filter(belongs_to_error)
        .groupBy("run_id", error_line_no.alias("error_line_no"))
        .agg(
            F.max(error).alias("error"),
            F.count(trace).alias("detail_lines"),
            traces.alias("traces"),
        )
    )
    detail = F.when(
        F.col("detail_lines") > 0, F.array_join("traces.trace", "\n")
    ).alias("detail")
    return records.select(
        "run_id",
        F.col("error_line_no").alias("line_no"),
        "error.*",
        "detail_lines",
        detail,
    )
