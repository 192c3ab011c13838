"""Capture a run's log in the format that the monitoring jobs read."""

import logging
import time
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.functions.log_lines import SEPARATOR
from stopledger.functions.times import timestamp_literal


class RunLog:
    """Forwards entries to a logger and buffers all of them, regardless of the logger's level."""

    def __init__(self, logger: logging.Logger):
        self._logger = logger
        self._entries: list[str] = []

    def info(self, message: str) -> None:
        """Log a message at INFO level."""
        self._add(logging.INFO, message)

    def failure(self, message: str) -> None:
        """Log a message at ERROR level with the current exception's traceback."""
        self._add(logging.ERROR, f"{message}\n{traceback.format_exc().rstrip()}")

    @contextmanager
    def timed(self, stage: str) -> Iterator[None]:
        """Log the duration of a stage if it completes successfully."""
        start_time = time.monotonic()
        yield
        self.info(f"{stage} completed in {time.monotonic() - start_time:.2f} seconds")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the buffered lines as a DataFrame with the ``run_logs`` columns, except ``run_id``."""
        lines = F.posexplode(F.split(F.lit("\n".join(self._entries)), "\n")).alias(
            "index", "line"
        )
        modified_at = timestamp_literal(datetime.now(UTC)).alias("modified_at")
        lines_df = spark.range(1, numPartitions=1).select(lines)
        return lines_df.select(
            (F.col("index") + 1).alias("line_no"), "line", modified_at
        )

    def _add(self, level: int, message: str) -> None:
        self._logger.log(level, message)
        now = datetime.now(UTC)
        logged_at = f"{now:%Y-%m-%d %H:%M:%S},{now.microsecond // 1000:03d}"
        self._entries.append(
            SEPARATOR.join(
                [logged_at, self._logger.name, logging.getLevelName(level), message]
            )
        )
