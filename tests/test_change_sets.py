"""Tests for incremental, per-code maintenance of streaming change sets."""

import random
from datetime import date
from pathlib import Path

import pytest

from stopledger.folders import Folder
from stopledger.sinks.drafts import StagingArea
from stopledger.sources.tables import SCHEMAS
from stopledger.streaming import change_sets
from stopledger.streaming.change_sets import ChangeSetStore
from stopledger.streaming.final_results_sql import STREAM_SNAPSHOT_CHANGES
from stopledger.workspace import releasing_scratch, stage
from tests.support import (
    to_arrow_schema,
    assert_matches_sql,
    create_df,
    listing,
    collect_sorted_rows,
    setting,
    write_tables,
)

DAYS = [date(2024, 1, day) for day in (1, 8, 15, 22)]
SNAPSHOT_SCHEMA = SCHEMAS["stop_snapshots"]


def create_batch_df(spark, rows):
    return create_df(
        spark,
        [tuple(map(row.get, to_arrow_schema(SNAPSHOT_SCHEMA).names)) for row in rows],
        SNAPSHOT_SCHEMA,
    ).coalesce(1)


def make_late_row(day, row_id, code, name):
    return listing(day, (code, name))[0] | {"row_id": row_id}


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_late_batch_for_existing_date_recomputes_only_affected_codes(
    spark, out, monkeypatch, broadcast_threshold
):
    store = ChangeSetStore(spark, out)
    stops = [(str(code), "Same") for code in range(300)]
    store.add(
        create_batch_df(
            spark,
            listing(DAYS[0], *stops)
            + listing(DAYS[1], *stops[1:])
            + listing(DAYS[2], *stops),
        ),
        0,
    )
    files_before = set(Path(out, "changes").rglob("part-*"))
    paired_dfs = []
    original_pair_latest = change_sets.pair_latest
    monkeypatch.setattr(
        change_sets,
        "pair_latest",
        lambda *args: paired_dfs.append(original_pair_latest(*args)) or paired_dfs[0],
    )

    late_rows = [
        (2**40, "0", "Same"),
        (2**41, "299.0", "Other"),
        (1, "7", "Superseded"),
        (2, "x", "Invalid"),
    ]
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        store.add(
            create_batch_df(spark, [make_late_row(DAYS[1], *row) for row in late_rows]),
            1,
        )
    assert (
        paired_dfs[0].count() < 20
        and set(Path(out, "changes").rglob("part-*")) == files_before
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/patches"), "snapshot_date", "code", "change_type"
    ) == [
        (day, *change)
        for day in DAYS[1:3]
        for change in [("00000", None), ("00299", "name_changed")]
    ]
    expected = [(DAYS[1], "00299", "Other"), (DAYS[2], "00299", "Same")]
    assert (
        collect_sorted_rows(
            store.read().dropna(subset="previous_date"), "snapshot_date", "code", "name"
        )
        == expected
    )


def test_change_sets_match_sql_with_out_of_order_rows_late_dates_and_compaction(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(change_sets, "MAX_PATCHES", 3)
    rng = random.Random(0)
    store = ChangeSetStore(spark, out)
    row_ids = iter(random.Random(1).sample(range(999), 999))
    # The second date arrives only after the third has been patched against the first.
    for batch_id, day_indexes in enumerate([[0, 2], [2], [0, 1], [1, 2, 3], [0, 3]]):
        keys = [
            (DAYS[index], str(rng.randrange(12)))
            for index in day_indexes
            for _ in range(8)
        ]
        rows = [
            make_late_row(day, next(row_ids), code, rng.choice(["A", "A ", "B", None]))
            for day, code in keys
        ]
        store.add(create_batch_df(spark, rows), batch_id)
        assert_matches_sql(
            store.read(),
            write_tables(tmp_path / "all", stop_snapshots=rows),
            STREAM_SNAPSHOT_CHANGES,
        )
    assert len(list(Path(out, "patches").iterdir())) == 1


def test_recovers_from_replayed_batch_and_interrupted_compaction(
    spark, out, monkeypatch
):
    store = ChangeSetStore(spark, out)
    late_batch_df = create_batch_df(spark, [make_late_row(DAYS[1], 1, "1", "Mill")])
    store.add(
        create_batch_df(
            spark, listing(DAYS[0], ("1", "Mill")) + listing(DAYS[1], ("x", "Invalid"))
        ),
        0,
    )
    store.add(late_batch_df, 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        original_retire = StagingArea.retire
        patch.setattr(
            StagingArea,
            "retire",
            lambda staging, name: (
                1 / 0 if name == "patches" else original_retire(staging, name)
            ),
        )
        store.fold()
    store.add(late_batch_df, 1)
    store.add(
        create_batch_df(
            spark, [make_late_row(DAYS[1], 2, None, "No valid code in this batch")]
        ),
        2,
    )
    store.fold()
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/changes"), "snapshot_date", "change_type"
    ) == [(DAYS[0], "new")]


def test_scratch_cleanup_deletes_only_tables_staged_inside_the_context(spark):
    outer_df = stage(spark.range(1))
    with releasing_scratch(spark):
        inner_df = stage(outer_df)
    assert [
        Folder(spark, df.inputFiles()[0]).exists() for df in (outer_df, inner_df)
    ] == [True, False]
