"""Data quality checks on raw snapshots. Review these before relying on snapshot diffs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions import alias_columns
from stopledger.functions.codes import normalize_code
from stopledger.functions.geo import is_valid_coordinate
from stopledger.functions.metrics import total
from stopledger.functions.text import is_not_blank, strip
from stopledger.operators.calendar import date_literal, filter_by_dates
from stopledger.operators.skew import salted_join
from stopledger.operators.snapshots import SnapshotSeries, filter_valid_codes
from stopledger.workspace import stage

RECENT_DATES = 6


def compute_row_counts(
    snapshots: DataFrame, recent_dates: int = RECENT_DATES
) -> DataFrame:
    """Compute each snapshot's row count and its change from the previous snapshot.

    The unpartitioned window is safe because its input has only one row per date.
    """
    date_window = Window.orderBy("snapshot_date")
    previous_date = F.lag("snapshot_date").over(date_window)
    previous_count = F.lag("row_count").over(date_window)
    row_change = F.col("row_count") - previous_count
    counts = snapshots.groupBy("snapshot_date").agg(F.count("*").alias("row_count"))
    return counts.withColumns(
        {
            "previous_date": previous_date,
            "gap_days": F.datediff("snapshot_date", previous_date),
            "row_change": row_change,
            "change_pct": row_change * 100.0 / previous_count,
            "recent": F.lead("snapshot_date", recent_dates).over(date_window).isNull(),
        }
    )


def count_quality_issues(snapshots: DataFrame) -> DataFrame:
    """Count invalid, unnormalized and duplicate codes, blank or padded text, and invalid coordinates per snapshot."""
    code = F.col("normal_code")
    counts = {
        "row_count": F.count("*"),
        "invalid_codes": F.count_if(code.isNull()),
        "respelled_codes": F.count_if(code != F.col("code")),
        "surplus_rows": F.count(code) - F.count_distinct(code),
        "blank_names": F.count_if(~is_not_blank("name")),
        "blank_streets": F.count_if(~is_not_blank("street")),
        "padded_names": F.count_if(
            (strip("name") != F.col("name")) & is_not_blank("name")
        ),
        "bad_positions": F.count_if(~is_valid_coordinate(F.col("lat"), F.col("lon"))),
    }
    return (
        snapshots.withColumn("normal_code", normalize_code("code"))
        .groupBy("snapshot_date")
        .agg(*alias_columns(counts))
    )


def find_duplicate_codes(snapshots: DataFrame) -> DataFrame:
    """Find duplicate codes in each snapshot, with their raw code and name variant counts and the row that is kept.

    A first pass over the keys identifies the duplicates, so the more expensive distinct counts run only on those rows.
    """
    keys = ["code", "snapshot_date"]
    valid_rows = filter_valid_codes(
        snapshots.withColumn("spelling", F.col("code"))
    ).select(*keys, "row_id", "spelling", "name")
    key_counts = valid_rows.groupBy(*keys).agg(F.count("*").alias("copies"))
    duplicates = salted_join(
        valid_rows, stage(key_counts.filter(F.col("copies") > 1)), keys, "inner"
    )
    unpivoted = duplicates.unpivot(
        [*keys, "copies", "row_id"],
        ["spelling", strip("name").alias("name")],
        "column",
        "text",
    )
    variants = unpivoted.groupBy(*keys, "copies", "column", "text").agg(
        F.max("row_id").alias("row_id")
    )
    is_name = F.col("column") == "name"
    return variants.groupBy("snapshot_date", "code", "copies").agg(
        F.count_if(~is_name).alias("spellings"),
        F.count_if(is_name).alias("distinct_names"),
        F.max("row_id").alias("kept_row_id"),
        F.max_by("text", F.when(is_name, F.col("row_id"))).alias("kept_name"),
    )


def count_code_variants(snapshots: DataFrame) -> DataFrame:
    """Return each distinct non-null raw code with its normalized form and row count."""
    code_counts = (
        snapshots.filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count("*").alias("row_count"))
    )
    return code_counts.select(
        F.col("code").alias("raw_code"),
        normalize_code("code").alias("code"),
        "row_count",
    )


def classify_key_membership(series: SnapshotSeries) -> DataFrame:
    """Classify each code in the last two snapshots as ``added``, ``removed`` or ``common``, with both row counts."""
    latest_date = series.calendar.last
    is_current = F.col("snapshot_date") == date_literal(latest_date)
    previous_rows = F.count_if(~is_current)
    current_rows = F.count_if(is_current)
    columns = {
        "membership": F.when(previous_rows == 0, "added")
        .when(current_rows == 0, "removed")
        .otherwise("common"),
        "previous_rows": previous_rows,
        "current_rows": current_rows,
    }
    valid_rows = filter_valid_codes(
        filter_by_dates(series.rows, [series.calendar.before(latest_date), latest_date])
    )
    return valid_rows.groupBy("code").agg(*alias_columns(columns))


def count_key_differences(series: SnapshotSeries) -> DataFrame:
    """Count the codes added and removed in each snapshot, both by normalized code and by trimmed raw code."""
    calendar = series.calendar
    # Each row is used in two comparisons: as the current side on its own date, and as the previous side on the next.
    comparison_dates = F.posexplode(
        F.array("snapshot_date", calendar.next_date())
    ).alias("lag", "day")
    by_raw_code = (
        series.rows.select(strip("code").alias("spelling"), comparison_dates)
        .filter(F.col("day") > date_literal(calendar.first))
        .groupBy(F.col("day").alias("snapshot_date"), "spelling")
        .agg(
            F.count_if(F.col("lag") == 1).alias("previous_rows"),
            F.count_if(F.col("lag") == 0).alias("current_rows"),
        )
    )
    is_added = F.col("previous_rows") == 0
    is_removed = F.col("current_rows") == 0
    is_valid = F.col("code").isNotNull()
    row_counts = {
        "previous_rows": F.sum("previous_rows"),
        "current_rows": F.sum("current_rows"),
    }
    by_code = by_raw_code.groupBy(
        "snapshot_date", normalize_code("spelling").alias("code")
    ).agg(
        *alias_columns(row_counts),
        F.count_if(is_added).alias("text_added"),
        F.count_if(is_removed).alias("text_removed")
    )
    metrics = row_counts | {
        "previous_valid": total(F.when(is_valid, F.col("previous_rows"))),
        "current_valid": total(F.when(is_valid, F.col("current_rows"))),
        "common_codes": F.count_if(is_valid & ~is_added & ~is_removed),
        "added_codes": F.count_if(is_valid & is_added),
        "removed_codes": F.count_if(is_valid & is_removed),
        "passed": F.count_if(is_valid & (is_added | is_removed)) == 0,
        "text_added": total(F.when(is_valid, F.col("text_added"))),
        "text_removed": total(F.when(is_valid, F.col("text_removed"))),
    }
    by_date = by_code.groupBy("snapshot_date").agg(*alias_columns(metrics))
    return by_date.select(
        "snapshot_date", calendar.previous_date().alias("previous_date"), *metrics
    )
