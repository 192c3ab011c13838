from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stopledger import workspace
from stopledger.folders import Folder
from stopledger.plans.history import merge_current_stops
from stopledger.plans.history_sql import MERGE_CURRENT_STOPS
from stopledger.sinks.files import export
from stopledger.sinks.partitioned import PartitionedTable, save_by_date
from stopledger.sources.files import read_csv
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    create_df,
    listing,
    collect_sorted_rows,
    write_tables,
)

DAYS = [date(2024, 1, day) for day in (1, 2, 3)]


def test_partition_overwrite_clears_target_dates_without_rows_and_preserves_others(
    spark, out
):
    schema = "snapshot_date date, value string"
    save_by_date(create_df(spark, [(day, "old") for day in DAYS], schema), out, DAYS)
    assert collect_sorted_rows(
        save_by_date(create_df(spark, [(DAYS[0], "new")], schema), out, DAYS[:2])
    ) == [(DAYS[0], "new")]
    assert collect_sorted_rows(spark.read.parquet(out), "snapshot_date", "value") == [
        (DAYS[0], "new"),
        (DAYS[2], "old"),
    ]


@pytest.mark.parametrize("days", [DAYS[:1], DAYS])
def test_failed_overwrite_preserves_existing_rows_and_removes_staging_dir(
    spark, out, days
):
    existing_df = create_df(
        spark, [(day, "old") for day in days], "snapshot_date date, value string"
    )
    save_by_date(existing_df, out, days)
    with pytest.raises(PySparkException):
        save_by_date(
            existing_df.repartition(2).withColumn(
                "value", F.raise_error("value").cast("string")
            ),
            out,
            days,
        )
    assert collect_sorted_rows(
        spark.read.parquet(out), *existing_df.columns
    ) == collect_sorted_rows(existing_df) and len(list(Path(out).iterdir())) == len(
        days
    )


def test_failed_commit_restores_previous_folder(spark, out, monkeypatch):
    export(spark.range(1), f"{out}/table", "parquet")
    original_rename = Folder.rename
    monkeypatch.setattr(
        Folder,
        "rename",
        lambda folder, name, new_name: (
            1 / 0 if "draft" in name else original_rename(folder, name, new_name)
        ),
    )
    with pytest.raises(ZeroDivisionError):
        export(spark.range(5), f"{out}/table", "parquet")
    assert collect_sorted_rows(spark.read.parquet(f"{out}/table")) == [(0,)]


def test_csv_round_trip_preserves_leading_zeros_whitespace_quotes_and_newlines(
    spark, out
):
    schema = "code string, name string, lat double"
    rows = [
        ("00742", ' The "Kiln", west\\', 1.3000000000000003),
        ("00743", "Two\nlines ", None),
        ("00744", None, 0.0),
    ]
    export(create_df(spark, rows, schema), out, "csv")
    assert collect_sorted_rows(read_csv(spark, out, schema)) == rows


def test_incremental_master_table_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, out
):
    snapshots = list(by_hand.load_listings(awkward_dir).items())
    for day, rows in [*snapshots[:2], *snapshots[:1:-1]]:
        merge_current_stops(
            spark,
            write_tables(tmp_path / str(day), stop_snapshots=rows),
            output_dir=out,
        )
    state_dirs = sorted(Path(out, "master", "stops").iterdir())
    assert_matches_sql(
        merge_current_stops(spark, awkward_dir, output_dir=out),
        awkward_dir,
        MERGE_CURRENT_STOPS,
    )
    assert sorted(Path(out, "master", "stops").iterdir()) == state_dirs
    remerged_df = merge_current_stops(
        spark, awkward_dir, output_dir=out, only_date=snapshots[1][0]
    )
    assert_matches_sql(remerged_df, awkward_dir, MERGE_CURRENT_STOPS)


def test_interrupted_merge_preserves_last_committed_state(
    spark, tmp_path, out, monkeypatch
):
    first_dir = write_tables(
        tmp_path / "first", stop_snapshots=listing(DAYS[0], ("1", "Mill"))
    )
    second_dir = write_tables(
        tmp_path / "second", stop_snapshots=listing(DAYS[1], ("2", "Elm"))
    )
    rows_before = collect_sorted_rows(
        merge_current_stops(spark, first_dir, output_dir=out)
    )
    original_replace = PartitionedTable.replace

    def replace_then_fail(*args):
        original_replace(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(PartitionedTable, "replace", replace_then_fail)
        merge_current_stops(spark, second_dir, output_dir=out)
    assert (
        collect_sorted_rows(merge_current_stops(spark, first_dir, output_dir=out))
        == rows_before
    )
    merged_df = merge_current_stops(spark, second_dir, output_dir=out)
    assert collect_sorted_rows(merged_df, "code", "active", "removed_on") == [
        ("00001", False, DAYS[1]),
        ("00002", True, None),
    ]


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_cluster_workspace_requires_shared_checkpoint_dir():
    assert workspace.new_folder_path(
        make_fake_session("yarn", "hdfs:///shared/"), "stage"
    ).startswith("hdfs:///shared/stopledger-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder_path(make_fake_session("yarn", None), "stage")
