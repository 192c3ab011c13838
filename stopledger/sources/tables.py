"""Raw table schemas and readers. Each table is a ``<name>.parquet`` file or directory, optionally partitioned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopledger.folders import Folder

_RESULT_FIELDS = (
    "code string, road_name string, bus_description string, bus_services string, mrt_lrt_station string, "
    "success boolean, looked_up_at timestamp_ntz, error string"
)

SCHEMAS = {
    "stop_snapshots": (
        "row_id bigint, snapshot_date date, code string, name string, street string, lat double, lon double, "
        "loaded_at timestamp_ntz"
    ),
    "api_pages": (
        "response_id bigint, download_id bigint, snapshot_date date, page_offset bigint, http_status int, "
        "fetched_at timestamp_ntz, body string"
    ),
    "csv_files": "file_path string, modified_at timestamp_ntz, content string",
    "stop_pages": "page_id bigint, code string, fetched_at timestamp_ntz, html string, error string",
    "index_pages": "index_id bigint, fetched_at timestamp_ntz, html string",
    "lookup_requests": "request_id bigint, run_id bigint, code string, requested_at timestamp_ntz",
    "lookup_results": f"result_id bigint, run_id bigint, {_RESULT_FIELDS}",
    "checkpoint_rows": f"run_id bigint, file_name string, line_no int, {_RESULT_FIELDS}",
    "progress_files": "run_id bigint, file_name string, body string",
    "run_logs": "run_id bigint, line_no int, line string, modified_at timestamp_ntz",
    "run_files": "file_path string, run_id bigint, modified_at timestamp_ntz, content string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, which also avoids a schema inference job."""
    return _restore_column_order(
        spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name)), name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple raw tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` marks it as empty so the optimizer can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream, in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # By default Spark ignores files over a week older than the newest one, but late-arriving files must be read.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = get_table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # A streaming source path must be a directory or a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return _restore_column_order(reader.parquet(path), name)


def _restore_column_order(df: DataFrame, name: str) -> DataFrame:
    """Restore the declared column order, since Spark moves partition columns to the end."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(",")]
    return df if df.columns == columns else df.select(*columns)
