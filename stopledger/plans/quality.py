"""Data quality jobs that validate and profile the stored snapshots, exactly or with approximate sketches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.operators import quality, sketches
from stopledger.plans.inputs import read_series
from stopledger.sinks.files import save
from stopledger.sinks.partitioned import save_by_date
from stopledger.sources.tables import read_table
from stopledger.workspace import resolve_output_folder

TABLES_WITH_CODES = (
    "stop_snapshots",
    "lookup_requests",
    "lookup_results",
    "stop_pages",
)


def clean_snapshots(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each date's stops, deduplicated by normalized code, and quarantine rows with invalid codes."""
    series = read_series(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    save(
        series.rejected_rows().hint("rebalance"), f"{folder}/quarantine/stop_snapshots"
    )
    return save_by_date(
        series.clean_stops(), f"{folder}/clean_snapshots", series.calendar.dates
    )


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw code in the snapshots to its normalized, zero-padded form."""
    return quality.count_code_variants(read_table(spark, data_dir, "stop_snapshots"))


def duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate codes within each snapshot, and report whether the duplicates conflict."""
    return quality.find_duplicate_codes(read_table(spark, data_dir, "stop_snapshots"))


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid keys, missing values and invalid coordinates per snapshot."""
    return quality.count_quality_issues(read_table(spark, data_dir, "stop_snapshots"))


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track row counts across snapshot dates to detect missed runs and sudden drops."""
    return quality.compute_row_counts(read_table(spark, data_dir, "stop_snapshots"))


def key_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the codes in the latest two snapshots as added, removed or common."""
    return quality.classify_key_membership(read_series(spark, data_dir))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether key differences between consecutive snapshots are real or only due to code formatting."""
    return quality.count_key_differences(read_series(spark, data_dir))


def approx_snapshot_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of codes, names and streets per snapshot, as a cheap check before a full diff."""
    return sketches.estimate_distinct_counts(
        read_table(spark, data_dir, "stop_snapshots")
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise Jaccard similarity between snapshots, to detect truncated ones and to choose a baseline."""
    return sketches.estimate_jaccard_similarities(read_series(spark, data_dir))


def frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter codes, such as placeholders, that dominate the snapshots or waste lookups."""
    code_dfs = (
        read_table(spark, data_dir, table).select(
            F.lit(table).alias("source_table"), "code"
        )
        for table in TABLES_WITH_CODES
    )
    return sketches.find_heavy_hitters(
        reduce(DataFrame.union, code_dfs), "source_table"
    )
