"""Tests for the operators that mitigate data skew from hot keys and long graph chains."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stopledger.operators import components, logs, skew
from stopledger.operators.sequences import SLICE_COLUMN, OrderedGroups, with_position
from stopledger.operators.skew import (
    HOT_ROWS_SETTING,
    find_hot_keys,
    salted_join,
    split_for_skewed_aggregation,
)
from stopledger.sources.tables import read_table
from tests import by_hand
from tests.support import create_df, physical_plan, collect_sorted_rows, setting


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    """Disable automatic broadcast joins and shuffle partition coalescing to mimic a cluster-scale job."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with setting(spark, conf):
        yield


def create_skewed_df(spark, row_count):
    """Create a DataFrame in which a third of the rows have key 0 and a third have a null key."""
    remainder = F.col("id") % 3
    return spark.range(row_count).withColumn(
        "key", F.when(remainder == 0, 0).when(remainder == 1, F.col("id"))
    )


def get_max_partition_share(df, partition_col):
    """Return the fraction of rows in the largest partition.

    Hashes all columns so that the optimizer cannot eliminate a left join whose columns are otherwise unused.
    """
    sizes = [
        size
        for _, size, _ in collect_sorted_rows(
            df.groupBy(partition_col).agg(F.count("*"), F.max(F.hash(*df.columns)))
        )
    ]
    return max(sizes) / sum(sizes)


def test_hot_keys_are_detected_and_salted_across_partitions(spark):
    skewed_df = create_skewed_df(spark, 900_000)
    lookup_df = skewed_df.groupBy("key").agg(F.max("id").alias("last_id"))
    assert set(find_hot_keys(skewed_df, "key")) == {0, None}
    assert (
        get_max_partition_share(
            skewed_df.join(lookup_df.hint("merge"), "key", "left"),
            F.spark_partition_id(),
        )
        > 0.33
    )
    assert (
        get_max_partition_share(
            salted_join(skewed_df, lookup_df, ["key"]), F.spark_partition_id()
        )
        < 0.22
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    skewed_df = create_skewed_df(spark, 600)
    lookup_df = spark.range(0, 300, 2).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], how, sample_of=create_skewed_df(spark, 900_000)
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_hot_keys_over_the_limit_fall_back_to_aqe_skew_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_VALUES", 1)
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 9 < 8, F.col("id") % 9 % 2).otherwise(F.col("id"))
    )
    with setting(spark, LOW_SKEW_THRESHOLD_SETTINGS | {HOT_ROWS_SETTING: "1000"}):
        joined_df = salted_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 60_000 and "skew=true" in physical_plan(
            joined_df
        )


def test_only_hot_keys_are_left_unshuffled_for_partial_aggregation(spark):
    cold_df, hot_df = split_for_skewed_aggregation(
        create_skewed_df(spark, 900_000), "key"
    )
    assert (
        cold_df.count() == 300_000
        and get_max_partition_share(cold_df, F.spark_partition_id()) < 0.14
    )
    assert collect_sorted_rows(hot_df.groupBy("key").count()) == [
        (None, 300_000),
        (0, 300_000),
    ] and "Exchange" not in physical_plan(hot_df)


def test_sliced_groups_match_plain_window_functions(spark):
    rng = random.Random(0)
    sort_keys = rng.sample(range(-5_000, 5_000), 900)
    rows = [
        (rng.choice([0, 0, rng.randrange(40)]), key, rng.choice([None] * 60 + [key]))
        for key in sort_keys
    ]
    df = create_df(spark, rows, "run int, no int, mark int")
    window = Window.partitionBy("run").orderBy("no")
    running_sums_df = df.withColumn("total", F.sum("no").over(window))
    preceding_df = df.withColumn(
        "above", F.lag(F.last("mark", ignorenulls=True).over(window)).over(window)
    )

    range_groups = OrderedGroups.by_range(df, ["run"], ["no"])
    assert get_max_partition_share(range_groups.rows, SLICE_COLUMN) < 0.2
    for groups in (range_groups, OrderedGroups.by_step(df, ["run"], "no", step=300)):
        assert collect_sorted_rows(
            groups.with_running_sums(total=F.col("no")), *running_sums_df.columns
        ) == collect_sorted_rows(running_sums_df)
        assert collect_sorted_rows(
            groups.with_preceding(above=F.col("mark")), *preceding_df.columns
        ) == collect_sorted_rows(preceding_df)
    assert collect_sorted_rows(with_position(df, ["no"]), "position", "no") == list(
        enumerate(sorted(sort_keys), 1)
    )


def test_stack_traces_span_slice_boundaries(spark, awkward_dir):
    logs_df = read_table(spark, awkward_dir, "run_logs")
    assert collect_sorted_rows(
        logs.extract_error_records(logs_df, lines_per_slice=1)
    ) == collect_sorted_rows(logs.extract_error_records(logs_df))


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_of_chains_cycles_and_stars(spark, links_per_task):
    rng = random.Random(0)
    nodes = [f"{number:x}" for number in rng.sample(range(10**6), 900)]
    chain = nodes[:400]
    cycle = nodes[400:450]
    spokes = nodes[450:750]
    other_nodes = nodes[750:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, [*cycle[1:], cycle[0]]),
        *((spoke, "hub") for spoke in spokes),
    ]
    edges += [tuple(rng.sample(other_nodes, 2)) for _ in range(70)]
    ignored_edges = [("self", "self"), ("half", None)]
    edges_df = create_df(spark, edges * 2 + ignored_edges, "a string, b string")
    actual = collect_sorted_rows(
        components.connected_components(edges_df, links_per_task)
    )

    nodes_by_component = defaultdict(set)
    for node, component in actual:
        nodes_by_component[component].add(node)
    expected = by_hand.components(set(sum(edges, ())), edges)
    assert Counter(node for node, _ in actual) == Counter(expected.keys())
    assert {
        node: nodes_by_component[component] for node, component in actual
    } == expected
