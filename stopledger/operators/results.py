"""Clean stored lookup results, classify them by outcome and compute run health metrics.

A result delivered more than once is counted once. Operators select the columns they need before deduplicating to
minimize shuffle size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import alias_columns
from stopledger.functions.metrics import (
    GOOD_THRESHOLD,
    WARNING_THRESHOLD,
    health_status,
    percent,
    format_percent,
)
from stopledger.functions.page_tables import (
    LABELS,
    MAIN_FIELDS,
    is_label,
    nullify_empty_or_label,
)
from stopledger.functions.text import is_not_blank, strip
from stopledger.operators.extraction import extract_records
from stopledger.operators.ranking import get_latest_per_key, get_top_n_per_group
from stopledger.operators.skew import salted_join
from stopledger.operators.snapshots import with_normalized_code, filter_valid_codes

SUCCESS = "success"
ERROR = "error"
NOT_FOUND = "not_found"

# Completeness metrics and their labels in the text report.
COMPLETENESS_LABELS = {
    "success": "Success count",
    "road": "Records with road name",
    "description": "Records with bus description",
}


def classify_outcome() -> Column:
    """Classify a result as ``success``, ``error``, or ``not_found`` (unsuccessful with no error message)."""
    return (
        F.when(F.col("success"), SUCCESS)
        .when(is_not_blank("error"), ERROR)
        .otherwise(NOT_FOUND)
    )


def with_outcome(results: DataFrame) -> DataFrame:
    """Deduplicate results, normalize codes, and add ``outcome`` and ``error_kind`` (error text before the first colon)."""
    error_kind = F.when(
        classify_outcome() == ERROR, strip(F.substring_index("error", ":", 1))
    )
    return with_normalized_code(results.distinct()).withColumns(
        {"outcome": classify_outcome(), "error_kind": error_kind}
    )


def repair_results(results: DataFrame, pages: DataFrame) -> DataFrame:
    """Normalize codes and update results by re-parsing the latest page per code and run with last-resort fallbacks.

    A result becomes successful if its page yields a road or description; ``recovered`` flags those that were not
    successful before. Pages are ordered by ``fetched_at``, then ``file_path``.
    """
    keys = ["code", "run_id"]
    order_by = ["fetched_at", "file_path"]
    records = extract_records(
        filter_valid_codes(pages).select(*keys, *order_by, "html", "error"),
        last_fallbacks=True,
    )
    latest_pages = get_latest_per_key(
        records.withColumn("page", F.struct(*LABELS, "success")),
        keys,
        order_by,
        ["page"],
    )
    is_found = F.col("page.success").eqNullSafe(True)
    repaired_columns = {
        field: F.coalesce(f"page.{field}", field) for field in LABELS
    } | {
        "success": F.when(is_found, True).otherwise(F.col("success")),
        "recovered": is_found & ~F.col("success").eqNullSafe(True),
    }
    return (
        salted_join(with_normalized_code(results), latest_pages, keys)
        .withColumns(repaired_columns)
        .drop("page")
    )


def clean_results(results: DataFrame) -> DataFrame:
    """Trim road and description, null out empty values and leaked labels, and set ``success`` if either remains."""
    road, description = (strip(field) for field in MAIN_FIELDS)
    columns = {
        "road_name": nullify_empty_or_label(road),
        "bus_description": nullify_empty_or_label(description),
        "label_leaked": is_label(road) | is_label(description),
    }
    cleaned = (
        with_normalized_code(results)
        .select("result_id", "code", *alias_columns(columns))
        .distinct()
    )
    return cleaned.withColumn("success", F.coalesce(*MAIN_FIELDS).isNotNull())


def select_outcomes(results: DataFrame) -> DataFrame:
    """Select the columns needed for run health metrics, without deduplicating."""
    return results.select(
        "result_id", "run_id", "looked_up_at", classify_outcome().alias("outcome")
    )


def count_outcomes(distinct_outcomes: DataFrame) -> DataFrame:
    """Count attempts, successes and errors per run, along with the timestamp of its latest result."""
    return distinct_outcomes.groupBy("run_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("outcome") == SUCCESS).alias("successes"),
        F.count_if(F.col("outcome") == ERROR).alias("errors"),
        F.max("looked_up_at").alias("last_result_at"),
    )


def with_health(
    counts: DataFrame,
    good_threshold: int = GOOD_THRESHOLD,
    warning_threshold: int = WARNING_THRESHOLD,
) -> DataFrame:
    """Add each run's success rate and health status to the output of ``count_outcomes``."""
    status = health_status("successes", "attempts", good_threshold, warning_threshold)
    return counts.withColumns(
        {"success_rate": percent("successes", "attempts"), "health": status}
    )


def profile_completeness(results: DataFrame) -> DataFrame:
    """Compute per-run counts and percentages of results that succeeded, have a road, and have a description."""
    is_populated = {
        "road": F.col("road_name") != "",
        "description": F.col("bus_description") != "",
    }
    flags = results.select(
        "result_id", "run_id", "success", *alias_columns(is_populated)
    ).distinct()
    metrics = {"total_records": F.count("*")}
    for flag in COMPLETENESS_LABELS:
        metrics |= {
            f"{flag}_count": F.count_if(flag),
            f"{flag}_pct": percent(F.count_if(flag), F.count("*")),
        }
    return flags.groupBy("run_id").agg(*alias_columns(metrics))


def format_completeness(profile: DataFrame) -> DataFrame:
    """Format each row of ``profile_completeness`` output as a text summary."""
    lines = [
        F.format_string(
            f"{label}: %d (%s)\n",
            f"{flag}_count",
            format_percent(f"{flag}_count", "total_records"),
        )
        for flag, label in COMPLETENESS_LABELS.items()
    ]
    heading = F.format_string(
        "=== Analysis for run %d ===\nTotal records: %d\n", "run_id", "total_records"
    )
    return profile.select(F.concat(heading, *lines).alias("text"))


def sample_results(results: DataFrame, sample_size: int) -> DataFrame:
    """Return the first ``sample_size`` successes and errors of each run. A result can appear in both samples."""
    sample_kinds = F.array_compact(
        F.array(F.when(F.col("success"), SUCCESS), F.when(F.col("error") != "", ERROR))
    )
    output_columns = ["result_id", "code", *MAIN_FIELDS, "error"]
    candidates = results.select(
        "run_id", F.explode(sample_kinds).alias("sample_kind"), *output_columns
    ).distinct()
    samples = get_top_n_per_group(
        candidates, ["run_id", "sample_kind"], ["result_id"], sample_size
    )
    return with_normalized_code(samples).select(
        "run_id", "sample_kind", "position", *output_columns
    )
