"""Tests for finding the latest dates of an unpartitioned table from Parquet footers, without a full scan."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from stopledger.plans.changes import snapshot_diff
from stopledger.sources.footers import (
    get_date_range,
    iter_snapshot_dates_desc,
    read_with_aggregate_pushdown,
)
from tests.support import (
    listing,
    list_part_files,
    physical_plan,
    collect_sorted_rows,
    write_tables,
)

DAYS = [
    date(2019, 5, 6),
    date(2023, 12, 25),
    date(2024, 1, 1),
    date(2024, 3, 25),
    date(2024, 4, 1),
]


def write_daily_row_groups(path, **options):
    """Write one row group per date, with another column of the same physical type before snapshot_date."""
    table = pa.table(
        {"valid_until": [date(2099, 1, 1)] * len(DAYS), "snapshot_date": DAYS}
    )
    pq.write_table(table, path, row_group_size=1, **options)
    return str(path)


def corrupt_row_data(path):
    """Overwrite the row data of a Parquet file, leaving its footer intact."""
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )


@pytest.mark.parametrize(
    "until", [date.max, DAYS[-1], date(2024, 3, 31), DAYS[0], date(2000, 1, 1)]
)
def test_yields_dates_in_descending_order_across_gaps(spark, tmp_path, until, caplog):
    dates = iter_snapshot_dates_desc(
        spark, write_daily_row_groups(tmp_path / "table"), until
    )
    assert (
        list(dates) == [day for day in reversed(DAYS) if day <= until]
        and not caplog.text
    )


def test_latest_date_uses_aggregate_pushdown_without_changing_session_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    path = write_daily_row_groups(tmp_path / "table")
    assert "PushedAggregation: [MIN(snapshot_date), MAX" in physical_plan(
        get_date_range(read_with_aggregate_pushdown(spark, path))
    )
    corrupt_row_data(Path(path))
    assert (
        next(iter_snapshot_dates_desc(spark, path)) == DAYS[-1]
        and spark.conf.getAll == original_conf
    )


def test_diff_does_not_read_rows_of_older_snapshots(spark, tmp_path):
    for day in DAYS:
        write_tables(tmp_path, stop_snapshots=listing(day, ("1", str(day))))
    for file in list_part_files(tmp_path / "stop_snapshots.parquet")[:-2]:
        corrupt_row_data(file)
    assert collect_sorted_rows(
        snapshot_diff(spark, str(tmp_path)), "old_name", "name"
    ) == [(str(DAYS[-2]), str(DAYS[-1]))]


def test_falls_back_to_scan_without_statistics_and_raises_on_missing_table(
    spark, tmp_path, caplog
):
    path = write_daily_row_groups(tmp_path / "table", write_statistics=False)
    assert (
        list(iter_snapshot_dates_desc(spark, path, DAYS[-2])) == DAYS[-2::-1]
        and "its rows were read" in caplog.text
    )
    with pytest.raises(AnalysisException):
        next(iter_snapshot_dates_desc(spark, str(tmp_path / "missing")))
