"""Tests for filtering out unmatched rows before a shuffle, regardless of the size of the key set."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from stopledger.operators.corrections import get_latest_lookups_for_codes
from stopledger.operators.key_filter import (
    MAX_FILTER_BYTES_SETTING,
    BloomFilter,
    KeyFilter,
)
from stopledger.plans.corrections import apply_corrections
from stopledger.plans.corrections_sql import APPLY_CORRECTIONS
from stopledger.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    create_df,
    listing,
    physical_plan,
    collect_sorted_rows,
    setting,
    stop_pages,
    write_tables,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
STRATEGY_SETTINGS = {
    "broadcast": {},
    "bloom": NO_BROADCAST_SETTINGS,
    "shuffle": NO_BROADCAST_SETTINGS | {MAX_FILTER_BYTES_SETTING: "0"},
}


@pytest.mark.parametrize(
    "max_bytes, passing_share", [(2**20, 1 / 200), (10_000, 1 / 5)]
)
def test_bloom_filter_has_bounded_size_no_false_negatives_and_few_false_positives(
    spark, max_bytes, passing_share
):
    df = spark.range(200_000).withColumn("code", F.col("id").cast("string"))
    bloom_filter = BloomFilter.of(
        df.filter("id < 20000").select("code"), 20_000, max_bytes
    )
    assert 8 * sum(len(words) for _, words in bloom_filter.blocks.collect()) == min(
        40_000, max_bytes
    )
    candidates_df, rejected_df = bloom_filter.split(df, F.col("code"))
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 20_000), F.count_if(F.col("id") >= 20_000)
    ).first()
    assert (
        true_positives == 20_000
        and 0 < false_positives < passing_share * 180_000
        and rejected_df.count() == 180_000 - false_positives
    )


@pytest.mark.parametrize("way", STRATEGY_SETTINGS)
def test_every_strategy_matches_plain_join(spark, way):
    rows = [(i % 50 or None, i) for i in range(200)]
    df = create_df(spark, rows, "key int, value int")
    with setting(spark, STRATEGY_SETTINGS[way]):
        key_filter = KeyFilter(
            create_df(spark, [(7,), (7,), (8,), (99,), (None,)], "key bigint"), 5
        )
        matched_df = key_filter.matching(df)
        unmatched_df = key_filter.others(df)
        candidates_df = key_filter.candidates(df)
        assert collect_sorted_rows(matched_df) == sorted(
            row for row in rows if row[0] in (7, 8)
        )
        assert (
            sorted(
                collect_sorted_rows(matched_df) + collect_sorted_rows(unmatched_df),
                key=lambda row: row[1],
            )
            == rows
        )
        assert set(collect_sorted_rows(matched_df)) <= set(
            candidates := collect_sorted_rows(candidates_df)
        ) and (len(candidates) < 40) == (way != "shuffle")
        assert "Exchange hash" not in physical_plan(candidates_df)


def test_bloom_filter_drops_most_unmatched_lookups_before_shuffle(spark, tmp_path):
    results = [
        {
            "result_id": i,
            "code": str(i % 2_000),
            "bus_description": f"Name {i}",
            "success": True,
        }
        for i in range(6_000)
    ]
    stops = listing(
        date(2024, 1, 1),
        *((f"{code}.0", "Old") for code in range(1_950, 2_050)),
        ("x", "Bad"),
    )
    data_dir = write_tables(tmp_path, stop_snapshots=stops, lookup_results=results)
    with setting(spark, NO_BROADCAST_SETTINGS):
        lookups_df = get_latest_lookups_for_codes(
            *read_tables(spark, data_dir, "stop_snapshots", "lookup_results")
        )
        assert (
            "_bloom_words" in physical_plan(lookups_df).partition("Exchange hash")[2]
            and 50 <= lookups_df.count() < 100
        )
        assert_matches_sql(
            apply_corrections(spark, data_dir), data_dir, APPLY_CORRECTIONS
        )
