"""Streaming jobs that update the monitoring tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.operators import logs, results
from stopledger.sinks.keyed import KeyedTable
from stopledger.sinks.partitioned import PartitionedTable
from stopledger.sources.tables import stream_table
from stopledger.streaming.runner import run_stream
from stopledger.streaming.state import deduplicate_stream
from stopledger.workspace import resolve_output_folder, stage

HEALTH_FIELDS = (
    "run_id bigint, attempts bigint, successes bigint, errors bigint, last_result_at timestamp_ntz, "
    "success_rate double, health string, batch_id bigint"
)
ACTIVITY_FIELDS = "run_id bigint, line_no int, logged_at timestamp_ntz, message string, category string, type string, batch_id bigint"


def stream_run_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each lookup run's success rate and health status. Each batch updates only the affected runs."""
    folder = f"{resolve_output_folder(spark, output_dir)}/health_stream"
    table = KeyedTable(spark, f"{folder}/health", HEALTH_FIELDS, ["run_id"])
    outcomes = results.select_outcomes(
        stream_table(spark, data_dir, "lookup_results", files_per_batch)
    )
    run_stream(
        deduplicate_stream(outcomes),
        partial(_merge_outcome_counts, table),
        folder,
        poll_seconds,
    )
    return table.read().drop("batch_id")


def stream_log_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Extract classified activities from incoming log lines, deduplicate them and append them to the activity table."""
    folder = f"{resolve_output_folder(spark, output_dir)}/activity_stream"
    table = PartitionedTable(spark, f"{folder}/activities", ACTIVITY_FIELDS, "batch_id")
    activities = logs.extract_activities(
        stream_table(spark, data_dir, "run_logs", files_per_batch)
    ).drop("time_text")
    run_stream(
        deduplicate_stream(activities),
        lambda batch, batch_id: table.replace(batch, [batch_id]),
        folder,
        poll_seconds,
    )
    return table.read().drop("batch_id")


def _merge_outcome_counts(
    table: KeyedTable, outcomes: DataFrame, batch_id: int
) -> None:
    """Add a batch's counts to the stored totals. Each row records its last batch ID to prevent double counting."""
    batch_counts = stage(results.count_outcomes(outcomes))
    counts = (
        table.read()
        .join(batch_counts, "run_id", "left_semi")
        .unionByName(batch_counts, allowMissingColumns=True)
    )
    sum_exprs = (
        F.sum(column).alias(column) for column in ("attempts", "successes", "errors")
    )
    max_exprs = (
        F.max(column).alias(column) for column in ("last_result_at", "batch_id")
    )
    totals = (
        counts.groupBy("run_id")
        .agg(*sum_exprs, *max_exprs)
        .filter(~F.col("batch_id").eqNullSafe(batch_id))
    )
    table.upsert(
        results.with_health(totals).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
    )
