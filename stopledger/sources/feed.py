"""The primary source: a paginated feed of stops that reports no total count and ends with an empty page."""

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopledger.operators.downloads import DOWNLOAD_KEY, PAGE_SIZE
from stopledger.sinks.partitioned import PartitionedTable
from stopledger.sources.tables import SCHEMAS
from stopledger.workspace import stage_with_count

# Delay between feed requests, and backoff before each of the three retries of a failed request, in seconds.
REQUEST_DELAY_SECONDS = 1.0
RETRY_BACKOFF_SECONDS = (5.0, 10.0, 15.0)

DEFAULT_WORKERS = 4
PAGES_PER_RANGE = 64
RESPONSE_SCHEMA = f"{SCHEMAS['api_pages']}, has_records boolean"


class FeedClient(Protocol):
    """A connection to the feed, reused by one worker for all its requests."""

    def get(self, download: Mapping[str, Any], page_offset: int) -> tuple[int, str]:
        """Return the status and body of one page for a download row. Raises ``OSError`` if there is no response."""

    def close(self) -> None:
        """Release the connection."""


@dataclass(frozen=True)
class LiveFeed:
    """Reads the feed using clients created on the executors by ``open_client``.

    The unit of work is a range of consecutive pages (a *stretch*), read until a page is empty or exhausts its
    retries. Each download starts with one range. Unfinished downloads get twice as many ranges in each subsequent
    wave, fetched in parallel, so a long listing is distributed across workers without knowing its length up front.
    Workers share the rate limit set by ``pause_seconds``: with four workers, each waits four times as long.
    """

    open_client: Callable[[], FeedClient]
    workers: int = DEFAULT_WORKERS
    page_size: int = PAGE_SIZE
    pages_per_stretch: int = PAGES_PER_RANGE
    pause_seconds: float = REQUEST_DELAY_SECONDS
    retry_waits: Sequence[float] = RETRY_BACKOFF_SECONDS
    sleep: Callable[[float], None] = time.sleep

    def download(self, downloads: DataFrame, checkpoint_dir: str) -> DataFrame:
        """Fetch all responses, including failures, for rows with a ``snapshot_date`` and a ``download_id``.

        Responses have the ``api_pages`` columns; ``operators.downloads`` determines which listings are complete.
        Each wave is saved under ``checkpoint_dir``, and a download restarted there skips the completed waves.
        """
        responses = PartitionedTable(
            downloads.sparkSession,
            checkpoint_dir,
            f"{RESPONSE_SCHEMA}, wave int",
            "wave",
        )
        completed_waves = responses.finished()
        downloads, download_count = stage_with_count(downloads)
        for wave in count():
            range_count = 2**wave
            if wave not in completed_waves:
                range_no = F.explode(
                    F.sequence(F.lit(range_count - 1), F.lit(2 * range_count - 2))
                )
                workers = max(1, min(self.workers, download_count * range_count))
                responses.replace(
                    self.read_stretches(
                        downloads.withColumn("stretch_no", range_no), workers
                    ),
                    [wave],
                )
            page_counts = (
                responses.read([wave])
                .where("has_records")
                .groupBy(*DOWNLOAD_KEY)
                .count()
            )
            unfinished = page_counts.where(
                F.col("count") == range_count * self.pages_per_stretch
            )
            downloads, download_count = stage_with_count(
                downloads.join(unfinished, list(DOWNLOAD_KEY), "left_semi")
            )
            if not download_count:
                return responses.read().drop("has_records", "wave")

    def read_stretches(self, page_ranges: DataFrame, workers: int) -> DataFrame:
        """Fetch the responses for each row's download and page range (``stretch_no``), using ``workers`` tasks."""
        schema = StructType.fromDDL(RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(self.open_client()) as client:
                for batch in batches:
                    for page_range in batch.to_pylist():
                        responses = list(
                            self._read_stretch(
                                client, page_range, workers * self.pause_seconds
                            )
                        )
                        yield pa.RecordBatch.from_pylist(responses, arrow_schema)

        responses = page_ranges.repartition(workers).mapInArrow(fetch_partition, schema)
        return responses.withColumn(
            "response_id",
            F.xxhash64(*DOWNLOAD_KEY, "page_offset", "fetched_at", "response_id"),
        )

    def _read_stretch(
        self, client: FeedClient, page_range: Mapping[str, Any], delay: float
    ) -> Iterator[dict[str, Any]]:
        first_page = page_range["stretch_no"] * self.pages_per_stretch
        for page_no in range(first_page, first_page + self.pages_per_stretch):
            for attempt, backoff in enumerate([0, *self.retry_waits]):
                self.sleep(max(delay, backoff))
                response = _fetch_page(client, page_range, page_no * self.page_size)
                yield response | {"response_id": attempt}
                if response["has_records"] is not None:
                    break
            if not response["has_records"]:
                return


def _fetch_page(
    client: FeedClient, download: Mapping[str, Any], page_offset: int
) -> dict[str, Any]:
    """Request a page once. ``has_records`` is null if the request fails or the response is not a valid page."""
    try:
        status, body = client.get(download, page_offset)
    except OSError:
        status, body = None, None
    return {column: download[column] for column in DOWNLOAD_KEY} | {
        "page_offset": page_offset,
        "http_status": status,
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        "body": body,
        "has_records": _has_nonempty_records(body) if status == 200 else None,
    }


def _has_nonempty_records(body: str | None) -> bool | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    records = page.get("value") if isinstance(page, dict) else None
    return bool(records) if isinstance(records, list) else None
