"""Tests that driver work and task counts do not scale with the number of small files. File contents are synthetic."""

import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext

from stopledger.folders import Folder
from stopledger.plans.exports import export_run_logs
from stopledger.sinks import plain_files
from stopledger.sources.files import packing_small_files
from tests.support import (
    DEFAULT_TIMESTAMP,
    create_df,
    collect_sorted_rows,
    setting,
    stop_pages,
    read_visible_files,
    write_tables,
)

MANY_TASKS_AND_BATCHES_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
FILE_CONTENTS = {
    f"a b+c%20={number}/é.gz": [f"{number} 🚏", None, "", "a\r\nb"]
    for number in range(30)
}
FILE_CONTENTS["a b+c%20=2/large.log"] = [str(number) for number in range(150)]


@pytest.fixture
def runs(spark):
    return range(max(200, 20 * spark.sparkContext.defaultParallelism))


@contextmanager
def fewer_steps_than(spark, bound):
    """Assert that each stage's task count and the driver's `Folder.join_parts` call count stay below `bound`."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with mock.patch.object(
            Folder, "join_parts", autospec=True, side_effect=Folder.join_parts
        ) as join_parts_spy:
            yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < bound
    )
    assert join_parts_spy.call_count < bound


def assert_written(spark, uri, local_dir):
    rows = [
        (file, line_no, line)
        for file, lines in FILE_CONTENTS.items()
        for line_no, line in enumerate(lines)
    ]
    lines_df = create_df(spark, rows[::-1], "file string, line_no int, line string")
    with setting(spark, MANY_TASKS_AND_BATCHES_SETTINGS):
        plain_files.write_files(lines_df, ["line_no"], Folder(spark, uri))
    expected = {
        file: "".join(f"{line or ''}\n" for line in lines).encode()
        for file, lines in FILE_CONTENTS.items()
    }
    assert read_visible_files(local_dir) == expected and not list(
        Path(local_dir).rglob("_*")
    )


def test_exports_and_reads_back_many_logs_with_bounded_tasks_and_driver_calls(
    spark, tmp_path, out, runs
):
    lines = [
        (run_id, line_no, f"Line {line_no} of {run_id}")
        for run_id in runs
        for line_no in (1, 2)
    ]
    logs = [
        dict(zip(("run_id", "line_no", "line"), line), modified_at=DEFAULT_TIMESTAMP)
        for line in lines
    ]
    with fewer_steps_than(spark, len(runs) / 2):
        exported_df = export_run_logs(
            spark, write_tables(tmp_path / "data", run_logs=logs), output_dir=out
        )
    assert collect_sorted_rows(exported_df) == lines
    assert read_visible_files(f"{out}/logs") == {
        f"run_id={run_id}/collector_20240101_120000.log": f"Line 1 of {run_id}\nLine 2 of {run_id}\n".encode()
        for run_id in runs
    }


def test_writes_complete_files_across_batches_tasks_and_retries(
    spark, tmp_path, monkeypatch
):
    original_pieces = plain_files._pieces

    def fail_on_first_attempt(batches):
        yield from original_pieces(batches)
        if not TaskContext.get().attemptNumber():
            raise OSError("the storage is down")

    monkeypatch.setattr(plain_files, "_pieces", fail_on_first_attempt)
    assert_written(spark, tmp_path / "new é+%20", tmp_path / "new é+%20")


def test_writes_same_files_to_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.plain.link./files", tmp_path.as_uri()
    )
    assert_written(spark, "viewfs://plain/files/new", tmp_path / "new")


def test_small_file_packing_preserves_session_config(spark):
    with setting(spark, {"spark.sql.files.openCostInBytes": "5"}):
        original_conf = spark.conf.getAll
        with pytest.raises(OSError), packing_small_files(spark):
            assert spark.conf.get("spark.sql.files.openCostInBytes") == "5"
            raise OSError("the storage is down")
        assert spark.conf.getAll == original_conf
