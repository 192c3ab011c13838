"""Jobs that reconcile the saved lookup results with the snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.operators import agreement, corrections
from stopledger.operators.changes import delta
from stopledger.operators.extraction import explode_dropdown_options, extract_dropdowns
from stopledger.operators.snapshots import SnapshotSeries
from stopledger.plans.inputs import read_recent_snapshots, read_series
from stopledger.sinks.partitioned import save_by_date
from stopledger.sinks.publication import PUBLISHED_COLUMNS
from stopledger.sources.tables import read_table
from stopledger.workspace import resolve_output_folder, stage


def apply_corrections(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Apply the latest looked-up name for each code to the full current snapshot and record each name's source."""
    snapshot_df = read_recent_snapshots(
        spark, data_dir, run_date, count=1
    ).current_rows()
    lookups_df = corrections.get_latest_lookups_for_codes(
        snapshot_df, _read_lookup_results(spark, data_dir)
    )
    return corrections.correct_listing(snapshot_df, lookups_df).select(
        "row_id", *PUBLISHED_COLUMNS
    )


def latest_valid_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lookup results to the latest valid correction per stop."""
    return corrections.build_correction_ledger(_read_lookup_results(spark, data_dir))


def corrected_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write only the new and changed stops with their corrected names, for incremental consumers."""
    series = read_recent_snapshots(spark, data_dir, run_date)
    path = f"{resolve_output_folder(spark, output_dir)}/corrected_delta"
    delta_df = save_by_date(
        _build_corrected_delta(series, _read_lookup_results(spark, data_dir)),
        path,
        series.calendar.dates[-1:],
    )
    return delta_df.select(
        "code", "name", "corrected_name", "name_source", "street", "lat", "lon"
    )


def patch_from_delta(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Apply the corrected delta to the full current snapshot, as an incremental consumer would."""
    series = read_recent_snapshots(spark, data_dir, run_date)
    patched_df = corrections.patch_listing(
        series.current_rows(),
        _build_corrected_delta(series, _read_lookup_results(spark, data_dir)),
    )
    return patched_df.select("row_id", *PUBLISHED_COLUMNS)


def carry_forward_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each correction to later dates while the stop remains present with the same name."""
    return corrections.forward_fill_corrections(
        read_series(spark, data_dir), _read_lookup_results(spark, data_dir)
    )


def source_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and the changed names in the corrected snapshot, grouped by name source."""
    return corrections.compute_source_distribution(apply_corrections(spark, data_dir))


def sample_corrections(
    spark: SparkSession, data_dir: str, *, size: int = 3
) -> DataFrame:
    """Return the first ``size`` rows of the corrected snapshot whose name came from the website."""
    return corrections.sample_corrected_rows(apply_corrections(spark, data_dir), size)


def source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stops whose name or road differs between the feed and the website."""
    stops_df = read_recent_snapshots(spark, data_dir, count=1).current_stops(
        ["name", "street"]
    )
    return agreement.find_source_mismatches(
        stops_df, _read_lookup_results(spark, data_dir)
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the codes in the feed, the website dropdown and valid lookups to find unverified stops and orphans."""
    options_df = explode_dropdown_options(
        extract_dropdowns(read_table(spark, data_dir, "index_pages"))
    )
    return agreement.compute_source_coverage(
        in_feed=read_recent_snapshots(spark, data_dir, count=1).current_rows(),
        in_dropdown=options_df.select(F.col("option_value").alias("code")),
        confirmed=_read_lookup_results(spark, data_dir).filter(
            corrections.has_valid_name()
        ),
    )


def change_verification_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay until the first valid lookup for each new or renamed stop, including those still pending."""
    return agreement.compute_verification_delays(
        read_series(spark, data_dir), _read_lookup_results(spark, data_dir)
    )


def lookups_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup result to the stop's feed snapshot as of the lookup time."""
    return agreement.join_snapshot_name_as_of(
        read_series(spark, data_dir), _read_lookup_results(spark, data_dir)
    )


def mine_abbreviations(
    spark: SparkSession, data_dir: str, *, min_occurrences: int = 2
) -> DataFrame:
    """Find frequent word replacements, such as abbreviations, between the feed names and the website corrections."""
    stops_df = read_recent_snapshots(spark, data_dir, count=1).current_stops(["name"])
    return agreement.find_word_replacements(
        stops_df, _read_lookup_results(spark, data_dir), min_occurrences
    )


def _read_lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_results")


def _build_corrected_delta(series: SnapshotSeries, results: DataFrame) -> DataFrame:
    delta_df = stage(delta(series.current_pairs()))
    return corrections.correct_stops(
        delta_df, corrections.get_latest_lookups_for_codes(delta_df, results)
    )
