"""Find a table's latest snapshot dates from Parquet footer statistics, avoiding a full table scan."""

import logging
from collections.abc import Iterator
from datetime import date, timedelta
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.operators.calendar import SnapshotCalendar, date_literal

log = logging.getLogger(__name__)

INITIAL_LOOKBACK_DAYS = 32
LOOKBACK_GROWTH_FACTOR = 8

# Only the DataSource V2 Parquet reader supports aggregate pushdown. Each task then emits at most a few dates, so
# one shuffle partition is enough and adaptive query execution would only add jobs.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
}


def iter_snapshot_dates_desc(
    spark: SparkSession, path: str, until: date = date.max
) -> Iterator[date]:
    """Lazily yield the distinct ``snapshot_date`` values up to and including ``until``, in descending order.

    The latest date comes from footer statistics alone. Earlier dates are read in growing lookback windows, where the
    same statistics let Spark skip row groups outside the window. Falls back to a full scan if statistics are missing.
    """
    try:
        df = read_with_aggregate_pushdown(spark, path)
        ((min_date, max_date),) = get_date_range(df).collect()
    except (Py4JJavaError, PySparkException):
        dates = SnapshotCalendar.of(
            spark.read.schema("snapshot_date date").parquet(path)
        ).dates
        log.warning("No footers tell the dates in %s, so its rows were read", path)
        yield from (day for day in reversed(dates) if day <= until)
        return
    if max_date is None:
        return
    if max_date <= until:
        yield max_date
    end_offset, lookback_days = (
        min((until - min_date).days, (max_date - min_date).days - 1),
        INITIAL_LOOKBACK_DAYS,
    )
    while end_offset >= 0:
        bounds = (
            date_literal(min_date + timedelta(offset))
            for offset in (max(0, end_offset - lookback_days + 1), end_offset)
        )
        yield from reversed(
            SnapshotCalendar.of(
                df.filter(F.col("snapshot_date").between(*bounds))
            ).dates
        )
        end_offset, lookback_days = (
            end_offset - lookback_days,
            lookback_days * LOOKBACK_GROWTH_FACTOR,
        )


def get_date_range(df: DataFrame) -> DataFrame:
    """Return the min and max ``snapshot_date`` as one row. Metadata-only with ``read_with_aggregate_pushdown``."""
    return df.agg(F.min("snapshot_date"), F.max("snapshot_date"))


def read_with_aggregate_pushdown(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with aggregate pushdown enabled.

    Spark resolves column statistics by position, so the schema must be inferred from the files rather than declared.
    """
    return _create_pushdown_session(spark).read.parquet(path)


@lru_cache(maxsize=1)
def _create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session, including config such as credentials, to avoid modifying a session shared across threads."""
    pushdown_session = spark.newSession()
    inherited_conf = pushdown_session.conf.getAll
    for key, value in (spark.conf.getAll | AGGREGATE_PUSHDOWN_SETTINGS).items():
        if inherited_conf.get(key) != value and (
            spark.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            pushdown_session.conf.set(key, value)
    return pushdown_session
