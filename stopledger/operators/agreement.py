"""Reconcile the feed with the website and measure how long the website takes to verify feed changes."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions.text import is_not_blank, strip, words
from stopledger.functions.times import seconds_between
from stopledger.operators.changes import detect_stop_changes, select_lookup_candidates
from stopledger.operators.corrections import (
    assign_lookup_snapshot_dates,
    has_valid_name,
    get_latest_lookups,
)
from stopledger.operators.skew import salted_join
from stopledger.operators.snapshots import (
    SnapshotSeries,
    with_normalized_code,
    filter_valid_codes,
)
from stopledger.workspace import stage

SECONDS_PER_HOUR = 3600


def has_name_mismatch() -> Column:
    """Return whether ``name`` differs from the joined ``bus_description``, ignoring surrounding whitespace."""
    return ~strip("name").eqNullSafe(strip("bus_description"))


def find_source_mismatches(stops: DataFrame, results: DataFrame) -> DataFrame:
    """Return stops whose name or street differs from their latest valid lookup. Blank road names are ignored."""
    text_columns = ["name", "bus_description", "street", "road_name"]
    joined = stops.join(
        get_latest_lookups(results, ["bus_description", "road_name"]), "code"
    )
    flagged = joined.select(
        "code", *(strip(column).alias(column) for column in text_columns)
    ).withColumns(
        {
            "name_differs": has_name_mismatch(),
            "road_differs": is_not_blank("road_name")
            & ~F.col("road_name").eqNullSafe(F.col("street")),
        }
    )
    return flagged.filter(F.col("name_differs") | F.col("road_differs"))


def compute_source_coverage(**sources: DataFrame) -> DataFrame:
    """Return every normalized code with a presence flag per source, using one aggregation instead of outer joins."""
    tagged = (
        filter_valid_codes(df).select("code", F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    flags = (F.bool_or(F.col("source") == name).alias(name) for name in sources)
    return reduce(DataFrame.unionByName, tagged).groupBy("code").agg(*flags)


def compute_verification_delays(
    series: SnapshotSeries, results: DataFrame
) -> DataFrame:
    """Return each new or renamed stop's first valid lookup on or after the change date, and the delay in hours."""
    keys = ["snapshot_date", "code"]
    changes = select_lookup_candidates(
        detect_stop_changes(series.pairs(["name"]))
    ).select(*keys, "change_type")
    first_lookups = (
        assign_lookup_snapshot_dates(results, series.calendar)
        .groupBy(*keys)
        .agg(F.min("looked_up_at").alias("first_at"))
    )
    lookahead_window = Window.partitionBy("code").orderBy(F.desc("snapshot_date"))
    return (
        changes.unionByName(first_lookups, allowMissingColumns=True)
        .select(
            *keys,
            "change_type",
            F.min("first_at").over(lookahead_window).alias("verified_at")
        )
        .filter(F.col("change_type").isNotNull())
        .withColumn(
            "delay_hours",
            seconds_between("snapshot_date", "verified_at") / SECONDS_PER_HOUR,
        )
    )


def join_snapshot_name_as_of(series: SnapshotSeries, results: DataFrame) -> DataFrame:
    """As-of join each lookup result to the stop's name in the snapshot that was current at lookup time."""
    dated_results = with_normalized_code(results).select(
        "result_id",
        "code",
        series.calendar.date_in_force("looked_up_at").alias("snapshot_date"),
        F.when(has_valid_name(), F.col("bus_description")).alias("bus_description"),
    )
    stops = series.stops(["name"]).withColumn("listed", F.lit(True))
    return salted_join(
        dated_results.distinct(),
        stops,
        ["code", "snapshot_date"],
        sample_of=dated_results,
    ).select(
        "result_id",
        "code",
        "snapshot_date",
        F.col("listed").isNotNull().alias("listed"),
        strip("name").alias("primary_name"),
        F.when(
            F.col("listed") & F.col("bus_description").isNotNull(), ~has_name_mismatch()
        ).alias("same_name"),
    )


def find_word_replacements(
    stops: DataFrame, results: DataFrame, min_occurrences: int
) -> DataFrame:
    """Find frequent word substitutions between feed and website names that have the same word count."""
    tokenized = stops.join(get_latest_lookups(results), "code").select(
        words("name").alias("primary_word"),
        words("bus_description").alias("secondary_word"),
    )
    aligned = tokenized.filter(F.size("primary_word") == F.size("secondary_word"))
    word_pairs = aligned.select(
        F.inline(F.arrays_zip("primary_word", "secondary_word"))
    )
    counts = stage(
        word_pairs.groupBy("primary_word", "secondary_word").agg(
            F.count("*").alias("occurrences")
        )
    )
    totals = counts.groupBy("primary_word").agg(
        F.sum("occurrences").alias("all_matches")
    )
    frequent = counts.filter(
        (F.col("primary_word") != F.col("secondary_word"))
        & (F.col("occurrences") >= min_occurrences)
    )
    share = (F.col("occurrences") / F.col("all_matches")).alias("share")
    return salted_join(frequent, totals, ["primary_word"], "inner").select(
        *counts.columns, share
    )
