"""Helpers for building small tables and comparing results."""

import csv
import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema

from stopledger.folders import Folder
from stopledger.jobs import TABLE_JOBS
from stopledger.sources.tables import SCHEMAS, read_table

DEFAULT_TIMESTAMP = datetime(2024, 1, 1, 12)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_schema(schema_ddl):
    return pa.schema(
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema_ddl.split(", "))
    )


def create_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples. Uses Arrow to avoid starting Python workers in each test."""
    schema = to_arrow_schema(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        schema_ddl,
    )


def write_tables(folder, **tables):
    """Append a Parquet file to each named raw table under ``folder``. Rows are dicts; omitted columns are null."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        path = table_dir / f"part-{len(list_part_files(table_dir)):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)
    return str(folder)


def listing(snapshot_date, *stops):
    """Build ``stop_snapshots`` rows from (code, name) tuples, optionally extended with street, lat and lon."""
    return [
        dict(zip(("code", "name", "street", "lat", "lon"), stop))
        | {
            "row_id": snapshot_date.toordinal() * 1000 + row_no,
            "snapshot_date": snapshot_date,
            "loaded_at": DEFAULT_TIMESTAMP,
        }
        for row_no, stop in enumerate(stops)
    ]


def download(snapshot_date, stops):
    """Build ``api_pages`` rows for a complete download of (code, name) tuples, with two stops per page."""
    records = [{"BusStopCode": code, "Description": name} for code, name in stops]
    pages = [records[start : start + 2] for start in range(0, len(records), 2)] + [[]]
    return [
        {
            "response_id": snapshot_date.toordinal() * 1000 + page_no,
            "download_id": 0,
            "snapshot_date": snapshot_date,
        }
        | {
            "page_offset": 500 * page_no,
            "http_status": 200,
            "fetched_at": DEFAULT_TIMESTAMP,
        }
        | {"body": json.dumps({"value": page})}
        for page_no, page in enumerate(pages)
    ]


def make_stop_page(name):
    return f"<table><tr><td>Bus Stop Description</td><td>{name}</td></tr></table>"


def stop_pages(responses):
    """Build ``stop_pages`` rows from a mapping of stop code to website name, or to an exception for a failed fetch."""
    return [
        {"page_id": page_id, "code": code, "fetched_at": DEFAULT_TIMESTAMP}
        | (
            {"error": str(response)}
            if isinstance(response, Exception)
            else {"html": make_stop_page(response)}
        )
        for page_id, (code, response) in enumerate(responses.items())
    ]


class FailingSite:
    def waves(self, keys, key_count, settings):
        raise ConnectionError("the site is down")


def read_table_rows(data_dir, name):
    """Read a raw table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the raw tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def collect_sorted_rows(frame, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(
        (
            tuple(row)
            for row in (frame.select(*columns) if columns else frame).collect()
        ),
        key=_sort_key,
    )


def assert_rows(frame, expected):
    """Assert that the DataFrame has exactly the expected rows (dicts), ignoring order and float rounding error."""
    actual_rows = sorted(
        (tuple(row.values()) for row in frame.toArrow().to_pylist()), key=_sort_key
    )
    expected_rows = sorted(
        (tuple(row[column] for column in frame.columns) for row in expected),
        key=_sort_key,
    )
    for got, want in zip(actual_rows, expected_rows):
        assert all(map(_values_match, got, want)), f"{frame.columns}\n{got}\n{want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(frame, data_dir, sql):
    """Assert that the DataFrame has the same schema and rows as the SQL query's result."""
    expected = run_sql(data_dir, sql)
    assert (
        frame.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows(frame, expected.to_pylist())


def list_part_files(folder):
    """List the part files of an output folder in row order."""
    return sorted(Path(folder).glob("part-*"))


def read_csv_folder(folder):
    """Read all records from a folder of CSV files using Python's ``csv`` module."""
    records = []
    for path in list_part_files(folder):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_text_folder(folder):
    return "".join(path.read_text(encoding="utf-8") for path in list_part_files(folder))


def read_json_folder(folder):
    return [json.loads(line) for line in read_text_folder(folder).split("\n") if line]


def physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def record_written_plans(monkeypatch):
    """Return a list that captures the physical plan of each subsequent ``save`` or ``parquet`` write."""
    plans = []

    def with_plan_capture(write):
        def record_and_write(writer, *args, **kwargs):
            plans.append(physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return record_and_write

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


@contextmanager
def failing_storage(steps, error=OSError):
    """Fail the ``Folder.put`` and ``Folder.rename`` calls at the zero-based ``steps``. Yield the list of failed steps."""
    call_counter, failed_steps = count(), []

    def with_fault_injection(operation):
        def call_or_fail(*args):
            if (step := next(call_counter)) in steps:
                failed_steps.append(step)
                raise error("the storage is down")
            return operation(*args)

        return call_or_fail

    with mock.patch.multiple(
        Folder,
        put=with_fault_injection(Folder.put),
        rename=with_fault_injection(Folder.rename),
    ):
        yield failed_steps


def read_visible_files(folder):
    """Return the contents of all files under a folder by relative path, skipping hidden paths that Spark ignores."""
    paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    visible_paths = (
        path for path in paths if all(part[0] not in "._" for part in path.parts)
    )
    return {str(path): Path(folder, path).read_bytes() for path in visible_paths}


@contextmanager
def jobs_run_ahead(request, spark, data_dir):
    """Start the job for each selected test's ``name`` parameter in the module, and yield a blocking result getter.

    Query planning dominates the runtime on small tables, so the jobs run concurrently.
    """

    def run_job(name):
        frame = TABLE_JOBS[name](spark, data_dir)
        frame.toArrow()
        return frame

    selected_tests = (
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        job_names = dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
        futures = {name: pool.submit(run_job, name) for name in job_names}
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


@contextmanager
def setting(spark, values):
    """Override Spark session config for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(got, want):
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want


def _sort_key(row):
    return [_value_key(value) for value in row]


def _value_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list) or value != value:
        return (2, repr(value))
    return (1, value)
