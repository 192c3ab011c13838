"""Validate sketch estimates against exact results and the model against held-out stops."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from stopledger.plans import monitoring, quality
from stopledger.plans.prediction import predict_name_correction
from tests import by_hand
from tests.by_hand import normal, strip
from tests.support import (
    DEFAULT_TIMESTAMP,
    listing,
    read_json_folder,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write snapshots that exceed sketch capacity. Two are identical, and each spans several files."""
    codes_by_day = {
        1: range(60_000),
        2: range(59_999, -1, -1),
        3: range(30_000, 90_000),
        4: range(100_000, 101_000),
    }
    rows = [
        {
            "snapshot_date": date(2024, 1, day),
            "code": str(code),
            "name": f"Stop {code // 2}",
            "street": str(code % 9),
        }
        for day, codes in codes_by_day.items()
        for code in codes
    ]
    rows += [
        {"snapshot_date": date(2024, 1, 4), "code": code}
        for code in ["7"] * 1_900 + ["8"] * 900
    ]
    random.Random(0).shuffle(rows)
    data_dir = tmp_path_factory.mktemp("large")
    for offset in range(4):
        write_tables(data_dir, stop_snapshots=rows[offset::4])
    return write_tables(data_dir, lookup_requests=[], lookup_results=[], stop_pages=[])


@pytest.fixture(params=["small_dir", "awkward_dir", "large_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def group_rows_by_date(data_dir):
    rows_by_date = {}
    for row in read_table_rows(data_dir, "stop_snapshots"):
        values = normal(row["code"]), strip(row["name"]), strip(row["street"])
        rows_by_date.setdefault(row["snapshot_date"], []).append(values)
    return rows_by_date


def test_cardinalities_are_within_five_percent(spark, any_dir):
    estimates = {
        day: counts
        for day, *counts in collect_sorted_rows(
            quality.approx_snapshot_cardinality(spark, any_dir)
        )
    }
    for day, rows in group_rows_by_date(any_dir).items():
        row_count, *distinct_counts = estimates.pop(day)
        assert row_count == len(rows)
        assert distinct_counts == pytest.approx(
            [len(set(filter(None, column))) for column in zip(*rows)], rel=0.05
        )
    assert not estimates


def test_jaccard_similarity_is_within_tolerance_and_exact_for_identical_snapshots(
    spark, any_dir
):
    stops_by_date = {
        day: {row[:2] for row in rows if row[0]}
        for day, rows in group_rows_by_date(any_dir).items()
    }
    estimates = collect_sorted_rows(quality.approx_snapshot_overlap(spark, any_dir))
    assert [estimate[:2] for estimate in estimates] == list(
        combinations(sorted(stops_by_date), 2)
    )
    for earlier_date, later_date, similarity in estimates:
        a = stops_by_date[earlier_date]
        b = stops_by_date[later_date]
        assert similarity == (
            1 if a == b else pytest.approx(len(a & b) / len(a | b), abs=0.05)
        )


def test_frequent_codes_are_reported_and_rare_ones_are_not(spark, any_dir):
    reported = {
        (table, code): count
        for table, code, count in collect_sorted_rows(
            quality.frequent_codes(spark, any_dir)
        )
    }
    for table in quality.TABLES_WITH_CODES:
        counts = Counter(
            filter(
                None, (normal(row["code"]) for row in read_table_rows(any_dir, table))
            )
        )
        half_percent = counts.total() / 200
        for code, count in counts.items():
            if (table, code) in reported:
                assert count >= half_percent >= abs(reported.pop((table, code)) - count)
            else:
                assert count < 2 * half_percent
    assert not reported


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(0)
    durations = {
        "Page": [f"{rng.expovariate(1):.3f}" for _ in range(60_000)],
        "Job": ["7"],
        "Diff": ["1", "2", "3"],
    }
    messages = [
        f"{stage} (x) completed in {seconds} seconds"
        for stage, samples in durations.items()
        for seconds in samples
    ]
    lines = [
        {
            "run_id": line_no % 3,
            "line_no": line_no,
            "line": f"2024-01-01 00:00:00,000 - job - DEBUG - {message}",
        }
        for line_no, message in enumerate(messages)
    ]
    data_dir = write_tables(
        tmp_path,
        run_logs=[
            line | {"modified_at": DEFAULT_TIMESTAMP} for line in lines + lines[-9:]
        ],
    )
    for stage, sample_count, *estimates in collect_sorted_rows(
        monitoring.approx_stage_quantiles(spark, data_dir)
    ):
        values = list(map(float, durations.pop(stage)))
        assert sample_count == len(values) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                sum(value <= estimate for value in values) / sample_count
                >= quantile - 0.01
            )
            assert (
                sum(value < estimate for value in values) / sample_count
                <= quantile + 0.01
            )
    assert not durations


def test_model_meets_holdout_auc_threshold_and_can_be_reloaded(spark, data_root, out):
    data_dir = str(data_root / "sf0.01")
    scores = collect_sorted_rows(
        predict_name_correction(spark, data_dir, output_dir=out)
    )

    stops = by_hand.get_last_row_by_code(
        list(by_hand.load_listings(data_dir).values())[-1]
    )
    results = by_hand.deduplicate_and_sort_by_time(
        read_table_rows(data_dir, "lookup_results"), "looked_up_at", "result_id"
    )
    lookups = by_hand.get_last_row_by_code(
        row for row in results if row["success"] and strip(row["bus_description"])
    )
    labels = {
        code: strip(stops[code]["name"]) != strip(lookups[code]["bus_description"])
        for code in {*stops} & {*lookups}
    }
    splits = {code: "test" if code[-1] in "05" else "train" for code in labels}
    expected = [
        (code, splits.get(code, "unlabelled"), labels.get(code))
        for code in sorted(stops)
    ]
    assert [row[:3] for row in scores] == expected

    positives, negatives = (
        [row[3] for row in scores if row[1:3] == ("test", label)]
        for label in (True, False)
    )
    auc = (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )
    (metrics,) = read_json_folder(f"{out}/name_correction/quality")
    assert auc >= 0.8 and metrics["area_under_roc"] == pytest.approx(auc)
    assert (
        collect_sorted_rows(
            predict_name_correction(
                spark, data_dir, model_dir=f"{out}/name_correction/model"
            )
        )
        == scores
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    stops = listing(date(2024, 1, 1), *((str(code), "Elm Ctr") for code in range(20)))
    mismatched_result = {"run_id": 1, "success": True, "bus_description": "Elm Centre"}
    results = [
        mismatched_result | {"result_id": code, "code": str(code)} for code in (0, 5)
    ]
    scores_df = predict_name_correction(
        spark, write_tables(tmp_path, stop_snapshots=stops, lookup_results=results)
    )
    assert [
        score for (score,) in collect_sorted_rows(scores_df, "score")
    ] == pytest.approx([0.5] * 20)
