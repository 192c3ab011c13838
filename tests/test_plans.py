"""Check that physical plans will scale on a large cluster and that every job handles empty input."""

import re

import pytest

from stopledger.jobs import TABLE_JOBS
from stopledger.operators.calendar import SnapshotCalendar
from stopledger.operators.changes import change_set
from stopledger.plans import (
    changes,
    ingest,
    monitoring,
    pages,
    reconcile,
    results,
    run_folders,
)
from stopledger.plans.inputs import read_series
from stopledger.sources.tables import SCHEMAS, read_table
from tests.support import (
    jobs_run_ahead,
    physical_plan,
    record_written_plans,
    setting,
    write_tables,
)


@pytest.fixture(scope="module")
def result_of_nothing(request, spark, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
    with jobs_run_ahead(request, spark, empty_dir) as get_result:
        yield get_result


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_empty_input_returns_no_rows_and_plan_has_no_cross_join_or_python_udf(
    result_of_nothing, name
):
    result_df = result_of_nothing(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        physical_plan(result_df),
    )
    assert result_df.collect() == []


def test_diff_pushes_down_two_date_filters_and_shuffles_once(spark, small_dir):
    plan = physical_plan(change_set(read_series(spark, small_dir).current_pairs()))
    assert (
        "Join" not in plan and plan.count("Exchange") == 1 and "partial_max_by" in plan
    )
    assert plan.count("EqualTo(snapshot_date") == 2 and "loaded_at" not in plan


def test_history_shuffles_once_and_prunes_unused_columns(spark, small_dir):
    plan = physical_plan(read_series(spark, small_dir).pairs(["name"]))
    assert (
        "Join" not in plan
        and plan.count("Exchange") == 1
        and plan.count("Window ") == 1
        and "street" not in plan
    )


def test_snapshot_dates_are_listed_from_partition_directories(
    spark, small_dir, tmp_path, monkeypatch
):
    series = read_series(spark, small_dir)
    path = tmp_path / "stop_snapshots.parquet"
    dates = series.calendar.dates
    series.rows.write.parquet(str(path), partitionBy="snapshot_date")
    (path / "snapshot_date=2030-01-01").mkdir()
    monkeypatch.delattr(SnapshotCalendar, "of")
    assert read_series(spark, str(tmp_path)).calendar.dates == dates
    assert read_series(spark, str(tmp_path), until=dates[2]).calendar.dates == dates[:3]


def test_pages_are_parsed_once_without_shuffle_given_enough_input_files(
    spark, small_dir, tmp_path, monkeypatch
):
    parallelism = spark.sparkContext.defaultParallelism
    read_table(spark, small_dir, "stop_pages").repartition(parallelism).write.parquet(
        str(tmp_path / "stop_pages.parquet")
    )
    written_plans = record_written_plans(monkeypatch)
    pages.extract_stop_records(spark, str(tmp_path))
    (plan,) = written_plans
    assert (
        plan.count("MapInArrow") == 1
        and "Exchange" not in plan.partition("MapInArrow")[2]
    )


@pytest.mark.parametrize(
    "job",
    [
        changes.change_history,
        reconcile.reconcile_delta,
        run_folders.reextract_kept_pages,
    ],
)
def test_write_plans_have_no_cross_join_python_udf_or_single_partition(
    spark, small_dir, monkeypatch, job
):
    written_plans = record_written_plans(monkeypatch)
    job(spark, small_dir)
    assert written_plans and not re.search(
        "Cartesian|NestedLoopJoin|BatchEvalPython|SinglePartition",
        "".join(written_plans),
    )


@pytest.mark.parametrize(
    "job", [results.sample_lookup_results, monitoring.recent_activity]
)
def test_top_n_per_run_applies_partial_limit_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(job(spark, small_dir))
    )


@pytest.mark.parametrize("job", [ingest.file_catalog, ingest.latest_snapshot_files])
def test_file_names_are_classified_without_reading_content(spark, small_dir, job):
    with setting(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "content" not in physical_plan(job(spark, small_dir))
