"""Jobs that fetch from the live sources. Only these require network access and the ``requests`` package."""

import json
import time
from contextlib import closing
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.operators.calendar import date_literal
from stopledger.operators.downloads import Downloads, with_record_count
from stopledger.operators.extraction import explode_dropdown_options, extract_dropdowns
from stopledger.operators.lookups import resumable_run
from stopledger.sinks.files import save
from stopledger.sources.feed import DEFAULT_WORKERS, LiveFeed
from stopledger.sources.http import HttpFeedClient, HttpSiteClient
from stopledger.sources.site import LiveSite
from stopledger.sources.tables import SCHEMAS, get_table_path
from stopledger.workspace import resolve_output_folder


def fetch_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_url: str,
    access_key_file: str,
    credentials_file: str | None = None,
    run_date: date | None = None,
    listings: int = 1,
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Download the feed for ``run_date`` (default: today), append all responses to ``api_pages`` and audit them.

    For a feed with multiple ``listings``, numbered from 0, include ``{download_id}`` in the URL. The access key and
    any JSON account credentials are read from files to keep secrets out of the process list. Responses are
    checkpointed under ``downloads/`` as they arrive, so an interrupted run can resume.
    """
    feed = create_live_feed(feed_url, access_key_file, credentials_file, workers)
    day = run_date or date.today()
    with resumable_run(spark, f"{data_dir}/downloads/{day}") as checkpoint_dir:
        responses_df = feed.download(
            build_download_requests(spark, day, listings), checkpoint_dir
        )
        responses_df.write.mode("append").parquet(get_table_path(data_dir, "api_pages"))
    return Downloads(with_record_count(responses_df)).audit()


def fetch_search_form(
    spark: SparkSession, data_dir: str, *, site_url: str
) -> DataFrame:
    """Fetch the website's search form, append it to ``index_pages`` and return the codes in its dropdown."""
    with closing(HttpSiteClient(site_url)) as client:
        row = (
            time.time_ns(),
            datetime.now(UTC).replace(tzinfo=None),
            client.search_form(),
        )
    page_df = spark.createDataFrame([row], SCHEMAS["index_pages"])
    page_df.write.mode("append").parquet(get_table_path(data_dir, "index_pages"))
    return explode_dropdown_options(extract_dropdowns(page_df))


def download_listings(
    requests_df: DataFrame, feed: LiveFeed, output_dir: str | None = None
) -> DataFrame:
    """Download the feed for each ``snapshot_date`` and ``download_id`` and return the records of complete downloads.

    All responses are persisted, and the ``download_audit`` report shows which downloads failed and at what offset.
    """
    output_root = resolve_output_folder(requests_df.sparkSession, output_dir)
    downloads = Downloads(
        with_record_count(feed.download(requests_df, f"{output_root}/feed_answers")),
        feed.page_size,
    )
    save(downloads.audit(), f"{output_root}/reports/download_audit")
    return downloads.records()


def build_download_requests(spark: SparkSession, day: date, listings: int) -> DataFrame:
    """Build one download request per listing for ``day``, with ``download_id`` starting at 0."""
    return spark.range(listings).select(
        F.col("id").alias("download_id"), date_literal(day).alias("snapshot_date")
    )


def create_live_feed(
    url: str,
    access_key_file: str | None,
    credentials_file: str | None,
    workers: int = DEFAULT_WORKERS,
) -> LiveFeed:
    """Create a ``LiveFeed`` for ``url`` that authenticates with the secrets in the given local files."""
    if not access_key_file:
        raise ValueError("The feed needs an access_key_file.")
    credentials = (
        json.loads(Path(credentials_file).read_text()) if credentials_file else None
    )
    return LiveFeed(
        partial(
            HttpFeedClient, url, Path(access_key_file).read_text().strip(), credentials
        ),
        workers,
    )


def website_at(url: str) -> LiveSite:
    """Create a ``LiveSite`` for the search form at ``url``, for use as a job's ``site`` argument."""
    return LiveSite(partial(HttpSiteClient, url))
