"""Jobs that process the output files of lookup runs: results, checkpoints, state files, logs and saved pages.

They read the ``run_files`` table or, if ``input_path`` is set, the files under that folder, deriving the run from each
file's path. When reading from a folder, each log and CSV file is split across tasks according to its size.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.functions.page_tables import LABELS
from stopledger.operators import run_files
from stopledger.operators.lookups import kept_pages, saved_results
from stopledger.operators.results import repair_results
from stopledger.operators.run_files import (
    CHECKPOINT,
    LOG,
    LOG_PREFIX,
    PAGE,
    RESULTS,
    RESULTS_PREFIX,
    STATE,
)
from stopledger.operators.skew import salted_join
from stopledger.sinks.keyed import KeyedTable
from stopledger.sinks.partitioned import PartitionedTable
from stopledger.sources.run_folder import RunFolder, RunTable
from stopledger.sources.tables import SCHEMAS, read_table
from stopledger.workspace import resolve_output_folder, stage

# The raw tables also record each row's source file, so that a modified file can be reloaded.
LOADED_FIELDS = {
    "lookup_results.parquet": f"{SCHEMAS['lookup_results']}, line_no int",
    "checkpoint_rows.parquet": SCHEMAS["checkpoint_rows"],
    "progress_files.parquet": SCHEMAS["progress_files"],
    "run_logs.parquet": SCHEMAS["run_logs"],
    "stop_pages.parquet": f"{SCHEMAS['stop_pages']}, run_id bigint",
    "quarantine/run_files": "line_no int, reason string, record string",
    "reports/stray_run_files": "run_id bigint",
    "loaded_files": "digest string",
}
LOADED_COLUMNS = (
    "file_path",
    "line_no",
    "run_id",
    "kind",
    *run_files.RESULT_COLUMNS,
    "text",
)
REPAIRED_FIELDS = (
    f"file_path string, line_no int, run_id bigint, code string, {', '.join(f'{field} string' for field in LABELS)}, "
    "success boolean, recovered boolean"
)


def load_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    input_path: str | None = None,
    results_prefix: str = RESULTS_PREFIX,
    log_prefix: str = LOG_PREFIX,
) -> DataFrame:
    """Parse the run files into five raw tables under ``output_dir``, and return their rows read back from storage.

    Nothing is trimmed, normalized or deduplicated. Invalid files and records with the wrong field count are
    quarantined with a reason, and unrecognized files are reported. Each call adds a ``load_no`` partition with the new
    and modified files, and deletes the modified files' rows from earlier loads. A load is committed once its
    ``loaded_files`` manifest is written, which happens last.
    """
    folder = resolve_output_folder(spark, output_dir)
    source = _open_run_files(spark, data_dir, input_path, results_prefix, log_prefix)
    tables = {
        name: PartitionedTable(
            spark,
            f"{folder}/{name}",
            f"{fields}, file_path string, load_no int",
            "load_no",
        )
        for name, fields in LOADED_FIELDS.items()
    }
    files_df = source.files
    previous_loads = tables["loaded_files"].finished()
    if previous_loads:
        files_df = _prepare_incremental_load(files_df, tables)

    def get_next_id(table_name: str, id_column: str) -> int:
        return 1 + (
            tables[table_name].read(previous_loads).agg(F.max(id_column)).first()[0]
            or 0
            if previous_loads
            else 0
        )

    records_df = stage(run_files.saved_records(files_df.drop("digest"), source.records))
    page_id = F.monotonically_increasing_id() + get_next_id(
        "stop_pages.parquet", "page_id"
    )
    dfs_by_table = {
        "lookup_results.parquet": run_files.results(
            records_df, get_next_id("lookup_results.parquet", "result_id")
        ),
        "checkpoint_rows.parquet": run_files.sound(records_df, CHECKPOINT),
        "progress_files.parquet": run_files.states(files_df),
        "run_logs.parquet": run_files.log_lines(files_df, source.lines),
        "stop_pages.parquet": run_files.pages(files_df).withColumn("page_id", page_id),
        "quarantine/run_files": run_files.rejections(files_df, records_df).hint(
            "rebalance"
        ),
        "reports/stray_run_files": files_df.filter(F.col("kind").isNull()),
        "loaded_files": files_df,
    }
    for name, df in dfs_by_table.items():
        tables[name].replace(df, [max(previous_loads, default=0) + 1])
    loaded_df = _union_loaded_tables(
        {name: table.read() for name, table in tables.items()}
    )
    return (
        salted_join(
            loaded_df, source.files.select("file_path"), ["file_path"], "left_semi"
        )
        if previous_loads
        else loaded_df
    )


def reextract_kept_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    input_path: str | None = None,
    lookup_dir: str | None = None,
    run_id: int = 0,
) -> DataFrame:
    """Repair saved results offline by re-parsing their runs' saved pages with the last-resort fallbacks enabled.

    ``recovered`` flags the failed lookups that became successes. The repaired results are upserted by run.
    If ``lookup_dir`` is set, the input is instead the folder of a lookup job run with ``keep_pages``, such as
    ``lookups/listed_stops/run-1``; its results have no line numbers and are stored under ``run_id``.
    """
    if lookup_dir:
        lineage_columns = {
            "file_path": F.lit(lookup_dir),
            "line_no": F.lit(None).cast("int"),
            "run_id": F.lit(run_id).cast("bigint"),
        }
        results_df, pages_df = (
            open_table(spark, lookup_dir).read().withColumns(lineage_columns)
            for open_table in (saved_results, kept_pages)
        )
    else:
        source = _open_run_files(spark, data_dir, input_path)
        results_df = stage(
            run_files.sound(
                run_files.saved_records(source.files, source.records), RESULTS
            )
        )
        pages_df = run_files.pages(source.files.drop("digest"))
    target_table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/repaired_results",
        REPAIRED_FIELDS,
        ["run_id"],
    )
    return target_table.upsert(repair_results(results_df, pages_df))


def _open_run_files(
    spark: SparkSession, data_dir: str, input_path: str | None, *prefixes: str
) -> RunFolder | RunTable:
    if input_path:
        return RunFolder(spark, input_path, *prefixes)
    return RunTable(read_table(spark, data_dir, "run_files"), *prefixes)


def _prepare_incremental_load(
    files_df: DataFrame, tables: dict[str, PartitionedTable]
) -> DataFrame:
    """Return the new and modified files, and delete their rows from earlier loads, updating the manifest last."""
    manifest_df = tables["loaded_files"].read()
    is_unchanged = (files_df["file_path"] == manifest_df["file_path"]) & files_df[
        "digest"
    ].eqNullSafe(manifest_df["digest"])
    files_df = stage(files_df.join(manifest_df, is_unchanged, "left_anti"))
    paths_df = files_df.select("file_path")
    stale_loads = sorted(
        row.load_no
        for row in manifest_df.join(paths_df, "file_path")
        .select("load_no")
        .distinct()
        .collect()
    )
    for table in tables.values() if stale_loads else ():
        table.replace(
            salted_join(table.read(stale_loads), paths_df, ["file_path"], "left_anti"),
            stale_loads,
        )
    return files_df


def _union_loaded_tables(tables: dict[str, DataFrame]) -> DataFrame:
    default_line_no = {"line_no": F.lit(1)}
    dfs_by_kind = {
        RESULTS: tables["lookup_results.parquet"],
        CHECKPOINT: tables["checkpoint_rows.parquet"],
        STATE: tables["progress_files.parquet"]
        .withColumnRenamed("body", "text")
        .withColumns(default_line_no),
        LOG: tables["run_logs.parquet"].withColumnRenamed("line", "text"),
        PAGE: tables["stop_pages.parquet"]
        .withColumnRenamed("html", "text")
        .withColumns(default_line_no),
    }
    tagged_dfs = (
        df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    ).select(*LOADED_COLUMNS)
