"""Jobs that clean, classify and profile the saved lookup results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.functions.metrics import GOOD_THRESHOLD, WARNING_THRESHOLD
from stopledger.operators import results, run_files, services
from stopledger.sinks.files import export
from stopledger.sinks.partitioned import PartitionedTable
from stopledger.sources.files import read_files
from stopledger.sources.tables import read_table
from stopledger.workspace import resolve_output_folder, stage


def analyze_lookup_results(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    input_path: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Profile the completeness of the saved results for each run, or only ``run_id``, and write a text report.

    If ``input_path`` is set, results are read from the CSV files there that have a run timestamp in their name.
    """
    if input_path:
        files_df = run_files.with_kind(
            run_files.with_stamped_run(read_files(spark, input_path, "*.csv"))
        )
        results_df = run_files.results(
            run_files.saved_records(
                files_df.withColumn("kind", F.lit(run_files.RESULTS))
            )
        )
    else:
        results_df = _read_lookup_results(spark, data_dir)
    profile_df = stage(
        results.profile_completeness(
            results_df
            if run_id is None
            else results_df.filter(F.col("run_id") == run_id)
        )
    )
    report_df = results.format_completeness(profile_df.orderBy("run_id"))
    export(
        report_df,
        f"{resolve_output_folder(spark, output_dir)}/reports/result_analysis",
        "text",
    )
    return profile_df


def run_health(
    spark: SparkSession,
    data_dir: str,
    *,
    good_from: int = GOOD_THRESHOLD,
    warning_from: int = WARNING_THRESHOLD,
) -> DataFrame:
    """Classify each lookup run as ``good``, ``warning`` or ``danger`` based on its success rate."""
    counts_df = results.count_outcomes(
        results.select_outcomes(_read_lookup_results(spark, data_dir)).distinct()
    )
    return results.with_health(
        counts_df.select("run_id", "attempts", "successes"), good_from, warning_from
    )


def split_lookup_outcomes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write results partitioned by outcome; ``outcome=error`` is the dead-letter table, with full error messages."""
    classified_df = results.with_outcome(_read_lookup_results(spark, data_dir))
    outcomes = [results.SUCCESS, results.ERROR, results.NOT_FOUND]
    table = PartitionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/lookup_outcomes",
        classified_df.schema,
        "outcome",
    )
    table.overwrite(classified_df, outcomes)
    return table.read(outcomes).select(
        "result_id", "run_id", "code", "outcome", "error_kind"
    )


def scrub_lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace, remove leaked column labels and recompute the success flag of the saved results."""
    return results.clean_results(_read_lookup_results(spark, data_dir))


def sample_lookup_results(
    spark: SparkSession, data_dir: str, *, size: int = 5
) -> DataFrame:
    """Return the first ``size`` successes and the first ``size`` errors of each run."""
    return results.sample_results(_read_lookup_results(spark, data_dir), size)


def stop_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stop's latest service list, which often contains duplicates, into one row per distinct service."""
    return services.explode_services(_read_lookup_results(spark, data_dir))


def service_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the services that were added to or dropped from a stop between successive lookups."""
    return services.detect_service_changes(_read_lookup_results(spark, data_dir))


def service_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stops into connected components by shared services, to expose isolated stops and gaps in the lookups."""
    return services.find_service_networks(_read_lookup_results(spark, data_dir))


def _read_lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_results")
