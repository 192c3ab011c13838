"""Tests for snapshot diffs over the bucketed store. The SQL equivalence tests also verify their results."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stopledger.operators.changes import change_set, delta
from stopledger.operators.skew import HOT_ROWS_SETTING
from stopledger.plans import changes
from stopledger.plans.inputs import read_series
from stopledger.sinks import stop_store
from stopledger.sinks.stop_store import StopStore
from stopledger.sources.tables import read_table
from tests.support import (
    listing,
    list_part_files,
    physical_plan,
    collect_sorted_rows,
    setting,
    write_tables,
)

DAYS = [date(2024, 1, day) for day in (1, 8, 15)]
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def listings_dir(tmp_path):
    """Write snapshots that add, remove and rename stops on each date. One hot key holds a third of the rows."""
    for day_index, day in enumerate(DAYS):
        stops = [
            (str(code), f"Stop {code + day_index * (code % 7 == 0)}")
            for code in range(3 * day_index, 100 + 5 * day_index)
        ]
        write_tables(
            tmp_path / "data",
            stop_snapshots=listing(day, *stops, ("x", "Bad"), *[("99999", "New")] * 50),
        )
    return str(tmp_path / "data")


@pytest.fixture
def store(spark, tmp_path):
    return StopStore(spark, str(tmp_path / "the store's 100%"))


def read_listings(spark, data_dir):
    return read_table(spark, data_dir, "stop_snapshots")


def test_bucketed_join_avoids_shuffle_and_sort_and_matches_unbucketed_result(
    spark, listings_dir, store
):
    series = read_series(spark, listings_dir)
    assert (
        store.refresh(series.rows, DAYS) == DAYS == store.calendar().dates
        and not spark.catalog.listTables()
    )
    with setting(spark, NO_BROADCAST_SETTINGS):
        history_df = change_set(store.pairs_on(DAYS, series.calendar))
        last_delta_df = delta(store.pairs(*DAYS[1:]))
        for plan in map(physical_plan, (history_df, last_delta_df)):
            assert "SortMergeJoin" in plan and not re.search(r"Exchange|Sort \[", plan)
        assert collect_sorted_rows(history_df) == collect_sorted_rows(
            change_set(series.pairs())
        )
        assert collect_sorted_rows(last_delta_df) == collect_sorted_rows(
            delta(series.current_pairs())
        )


def test_hot_key_is_pre_aggregated_before_bucketing(
    spark, listings_dir, out, monkeypatch
):
    captured_dfs = []
    reduce_hot_keys = stop_store.with_hot_values_reduced
    monkeypatch.setattr(
        stop_store,
        "with_hot_values_reduced",
        lambda *args: captured_dfs.append(reduce_hot_keys(*args)) or captured_dfs[0],
    )
    with setting(spark, NO_BROADCAST_SETTINGS | {HOT_ROWS_SETTING: "20"}):
        StopStore(spark, out).refresh(read_listings(spark, listings_dir), DAYS[:1])
        assert captured_dfs[0].filter(
            "code = '99999'"
        ).count() == 1 and "partial_max_by" in physical_plan(captured_dfs[0])
    buckets = [
        pq.read_table(file)["code"].to_pylist()
        for file in list_part_files(f"{out}/snapshot_date={DAYS[0]}")
    ]
    assert sum(map(len, buckets)) == 101 and all(
        codes == sorted(codes) for codes in buckets
    )


def test_refresh_writes_only_new_and_changed_partitions(spark, listings_dir, out):
    def collect_diff(**options):
        return collect_sorted_rows(
            changes.snapshot_diff(spark, listings_dir, **options)
        )

    assert collect_diff(run_date=DAYS[1], store_dir=out) == collect_diff(
        run_date=DAYS[1]
    )
    files_before = set(Path(out).glob("snapshot_date=*/part-*"))
    assert collect_diff(baseline_date=DAYS[0], store_dir=out) == collect_diff(
        baseline_date=DAYS[0]
    )
    assert files_before < set(Path(out).glob("snapshot_date=*/part-*"))

    late_row = listing(DAYS[1], ("50", "Late"))[0] | {"row_id": 2**40}
    snapshots_df = read_listings(
        spark, write_tables(listings_dir, stop_snapshots=[late_row])
    )
    store = StopStore(spark, out)
    assert [store.refresh(snapshots_df, DAYS) for _ in range(2)] == [DAYS[1:2], []]
    assert ("00050", "Stop 50", "Late") in collect_sorted_rows(
        change_set(store.pairs(*DAYS[1:])), "code", "name", "old_name"
    )


def test_join_avoids_shuffle_when_bucket_count_changes(
    spark, listings_dir, store, monkeypatch
):
    snapshots_df = read_listings(spark, listings_dir)
    for day, num_buckets in zip(DAYS, (2, 4, 1)):
        monkeypatch.setattr(
            stop_store, "bucket_count", lambda *_, num_buckets=num_buckets: num_buckets
        )
        store.refresh(snapshots_df, [day])
    with setting(spark, NO_BROADCAST_SETTINGS):
        history_df = change_set(store.pairs_on(DAYS, store.calendar()))
        assert "Exchange" not in physical_plan(history_df)
        assert collect_sorted_rows(history_df) == collect_sorted_rows(
            change_set(read_series(spark, listings_dir).pairs())
        )


def test_failed_refresh_preserves_existing_partition_and_missing_date_raises(
    spark, listings_dir, store
):
    snapshots_df = read_listings(spark, listings_dir)
    store.refresh(snapshots_df.filter("code = 'x'"), DAYS[:1])
    with pytest.raises(PySparkException):
        store.refresh(
            snapshots_df.withColumn("name", F.raise_error("name").cast("string")), DAYS
        )
    assert store.pairs(None, DAYS[0]).isEmpty() and store.calendar().dates == DAYS[:1]
    with pytest.raises(ValueError, match="no stops of"):
        store.pairs(*DAYS[:2])
