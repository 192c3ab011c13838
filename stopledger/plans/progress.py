"""Jobs that report the progress and checkpoint state of each lookup run."""

from pyspark.sql import DataFrame, SparkSession

from stopledger.operators import progress
from stopledger.operators.lookups import DEFAULT_BATCH_SIZE
from stopledger.operators.run_files import RESULT_COLUMNS
from stopledger.sinks.files import save
from stopledger.sources.tables import read_table, read_tables
from stopledger.workspace import resolve_output_folder


def pending_keys(
    spark: SparkSession, data_dir: str, *, retry_failed: bool = False
) -> DataFrame:
    """Return each run's requested codes that have no result yet. Failures count as done unless ``retry_failed``."""
    tables = read_tables(
        spark, data_dir, "lookup_requests", "lookup_results", "checkpoint_rows"
    )
    return progress.pending(*tables, retry_failed)


def latest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each run's saved results from its latest cumulative checkpoint file."""
    checkpoint_rows = progress.last_checkpoints(
        read_table(spark, data_dir, "checkpoint_rows")
    )
    return checkpoint_rows.select(
        "run_id", "line_no", "checkpoint_no", *RESULT_COLUMNS
    ).distinct()


def progress_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per run summarizing how many of its requested codes have saved results."""
    summary = progress.summary(
        *read_tables(spark, data_dir, "lookup_requests", "lookup_results")
    )
    return save(
        summary, f"{resolve_output_folder(spark, output_dir)}/reports/progress", "json"
    )


def running_progress(
    spark: SparkSession, data_dir: str, *, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return each run's cumulative counts of completed and successful lookups by batch."""
    return progress.by_batch(
        *read_tables(spark, data_dir, "lookup_requests", "lookup_results"), batch_size
    )


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a restart that each run's saved state is consistent with its latest checkpoint."""
    return progress.state_audit(
        *read_tables(spark, data_dir, "progress_files", "checkpoint_rows")
    )
