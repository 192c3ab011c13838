"""Jobs that export data as plain files for consumers outside Spark."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.folders import Folder
from stopledger.functions.times import format_run_timestamp
from stopledger.operators import csv_files, run_files
from stopledger.operators.skew import salted_join
from stopledger.plans.corrections import apply_corrections
from stopledger.sinks.commits import committing, recover_interrupted_commit
from stopledger.sinks.drafts import drafting
from stopledger.sinks.plain_files import write_files
from stopledger.sinks.publication import (
    PUBLISHED_COLUMNS,
    PUBLISHED_SCHEMA,
    Publication,
    export_register,
)
from stopledger.sources.split_files import read_lines, read_split_csv
from stopledger.sources.tables import create_empty_df, read_table
from stopledger.workspace import resolve_output_folder, stage

log = logging.getLogger(__name__)

LOG_FOLDER = "logs"


def export_register_file(
    spark: SparkSession,
    data_dir: str,
    *,
    export_path: str | None = None,
    register_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the corrected register as a single CSV file at a fixed path and return the records read back from it.

    Uses the latest version published in ``register_dir`` if given, otherwise the current snapshot corrected with all
    saved lookups. Writes to ``export_path``, which defaults to ``register.csv`` in ``output_dir``. The file is UTF-8
    with one header row; nulls, empty strings and NaN are written as empty fields. Each export overwrites the whole
    file. If the export fails or the register is empty, the existing file is left unchanged.
    """
    path = export_path or f"{resolve_output_folder(spark, output_dir)}/register.csv"
    if register_dir:
        recover_interrupted_commit(spark, register_dir)
        register_df = Publication(spark, f"{register_dir}/published").newest()
    else:
        register_df = stage(apply_corrections(spark, data_dir))
    with committing(spark, Folder(spark, path).uri().rpartition("/")[0]) as commit:
        if register_df.isEmpty():
            log.warning("The register has no rows: nothing is exported")
            return create_empty_df(spark, f"record_no bigint, {PUBLISHED_SCHEMA}")
        export_register(register_df, path, commit)

    files_df, split_records = read_split_csv(spark, path)
    exported_df = csv_files.records(
        files_df, PUBLISHED_COLUMNS, cut=split_records
    ).select("record_no", *PUBLISHED_COLUMNS)
    return exported_df.withColumns(
        {col_name: F.col(col_name).cast("double") for col_name in ("lat", "lon")}
    )


def export_run_logs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export each run's log as a text file, for people and log collectors, and return the lines read back.

    Files are written to ``logs/run_id=<id>/collector_<stamp>.log``, where the stamp is the log's latest modification
    time, and can be loaded directly by ``load_files``. Redelivered lines are deduplicated and null lines are written
    as empty lines. A stored line with embedded line breaks is read back as multiple lines.
    """
    output_root = resolve_output_folder(spark, output_dir)
    logs_df = read_table(spark, data_dir, "run_logs")
    file_path_col = F.format_string(
        f"run_id=%d/{run_files.LOG_PREFIX}_%s.log",
        "run_id",
        format_run_timestamp(F.max("modified_at")),
    )
    files_df = stage(logs_df.groupBy("run_id").agg(file_path_col.alias("file")))
    lines_df = logs_df.select(
        "run_id", "line_no", F.coalesce("line", F.lit("")).alias("line")
    ).distinct()
    with drafting(spark, output_root) as draft:
        draft.folder.make(LOG_FOLDER)
        write_files(
            salted_join(lines_df, files_df, ["run_id"], "inner", logs_df),
            ["line_no"],
            draft.folder.inside(LOG_FOLDER),
        )
        draft.adopt(LOG_FOLDER)
    return run_files.with_stamped_run(
        read_lines(spark, f"{output_root}/{LOG_FOLDER}")
    ).select("run_id", "line_no", "line")
