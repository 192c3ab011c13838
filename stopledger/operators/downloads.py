"""Assemble raw responses from the paginated feed into listings.

A *download* is one paginated listing for one day. Its *pages* are the latest valid responses at offsets 0, 500, 1000
and so on, up to its *end offset*: the first offset whose page is empty or missing. Only an empty page proves that the
listing is complete. A truncated listing must never become a snapshot, as it would look like a mass removal of stops.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import alias_columns
from stopledger.functions.json_text import parse_json, parse_json_object
from stopledger.functions.metrics import total
from stopledger.operators.calendar import filter_by_dates
from stopledger.operators.sequences import ROWS_PER_STEP, OrderedGroups
from stopledger.operators.skew import salted_join
from stopledger.workspace import stage_with_metrics

# The feed's page size, and the mapping from snapshot column to feed field name and type.
PAGE_SIZE = 500
FEED_FIELDS = {
    "code": ("BusStopCode", "string"),
    "name": ("Description", "string"),
    "street": ("RoadName", "string"),
    "lat": ("Latitude", "double"),
    "lon": ("Longitude", "double"),
}

DOWNLOAD_KEY = ("download_id", "snapshot_date")
COMPLETE = "complete"
EMPTY = "empty"
REFUSED = "refused"
TRUNCATED = "truncated"


def with_record_count(responses: DataFrame) -> DataFrame:
    """Add ``record_count``, which is null unless the response is valid: HTTP 200 with a well-formed page body."""
    page = parse_json_object("body", "value: array<string>")
    return responses.withColumn(
        "record_count", F.when(F.col("http_status") == 200, F.array_size(page["value"]))
    )


class Downloads:
    """The downloads in a table of responses processed by ``with_record_count``.

    Completeness is computed on a narrow table with one row per offset. Response bodies are re-read only for pages
    whose records are requested. ``is_complete`` is true if all downloads finished and at least one has records.
    """

    def __init__(self, responses: DataFrame, page_size: int = PAGE_SIZE):
        self._responses = responses
        self._page_size = page_size
        offsets = _aggregate_responses_by_offset(responses, page_size)
        offset = F.col("page_offset")
        record_count = F.col("record_count")
        is_page_aligned = (offset >= 0) & (offset % page_size == 0)
        empty_or_missing = offsets.filter(
            is_page_aligned & (record_count.isNull() | (record_count == 0))
        )
        end_offsets = empty_or_missing.groupBy(*DOWNLOAD_KEY).agg(
            F.min(offset).alias("end_offset"),
            F.min_by(record_count.isNotNull(), offset).alias("is_whole"),
        )
        is_page = (
            is_page_aligned & (offset <= F.col("end_offset")) & record_count.isNotNull()
        )
        joined = salted_join(
            offsets, end_offsets, DOWNLOAD_KEY, "inner", sample_of=responses
        )
        is_complete = F.bool_and("is_whole") & (F.max("end_offset") > 0)
        self._offsets, metrics = stage_with_metrics(
            joined.withColumn("is_page", is_page), is_complete=is_complete
        )
        self.is_complete = bool(metrics["is_complete"])

    def audit(self) -> DataFrame:
        """Return one row per download with its counts, ``status`` and, if unfinished, the offset to resume from."""
        is_finished = F.col("is_whole")
        has_records = F.col("end_offset") > 0
        counts = {
            "responses": F.sum("attempts"),
            "bad_responses": F.sum("bad_responses"),
            "page_count": F.count_if("is_page"),
            "record_count": total(F.when(F.col("is_page"), F.col("record_count"))),
        }
        status = (
            F.when(is_finished & has_records, COMPLETE)
            .when(is_finished, EMPTY)
            .when(has_records, TRUNCATED)
        )
        status_columns = {
            "status": status.otherwise(REFUSED),
            "missing_offset": F.when(~is_finished, F.col("end_offset")),
        }
        downloads = self._offsets.groupBy(*DOWNLOAD_KEY, "end_offset", "is_whole").agg(
            *alias_columns(counts)
        )
        return downloads.select(
            "snapshot_date", "download_id", *counts, *alias_columns(status_columns)
        )

    def days(self) -> DataFrame:
        """Return one row per day with its ``status``: complete if all its downloads finished and any has records."""
        unfinished_count = F.count("missing_offset")
        refused_count = F.count_if(F.col("status") == REFUSED)
        status = (
            F.when(refused_count == F.count("*"), REFUSED)
            .when(unfinished_count > 0, TRUNCATED)
            .when(F.sum("record_count") == 0, EMPTY)
            .otherwise(COMPLETE)
        )
        aggregates = {
            "downloads": F.count("*"),
            "unfinished_downloads": unfinished_count,
            "records": F.sum("record_count"),
            "status": status,
        }
        return self.audit().groupBy("snapshot_date").agg(*alias_columns(aggregates))

    def progress(self) -> DataFrame:
        """Return one row per page with its attempt count and the download's running total of records."""
        pages = self._offsets.filter("is_page").withColumn(
            "record_count", F.col("record_count").cast("bigint")
        )
        ordered = OrderedGroups.by_step(
            pages, DOWNLOAD_KEY, "page_offset", ROWS_PER_STEP * self._page_size
        )
        return ordered.with_running_sums(running_total=F.col("record_count")).select(
            "snapshot_date",
            "download_id",
            "page_offset",
            "response_id",
            "attempts",
            "record_count",
            "running_total",
        )

    def records(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the raw records of finished downloads, optionally restricted to the given days."""
        return _explode_records(
            self._page_bodies(days).dropDuplicates([*DOWNLOAD_KEY, "page_offset"])
        )

    def listing(self, day: date) -> DataFrame:
        """Return a complete day's records with a ``row_id`` that increases by download, offset and position in the page.

        A single shuffle of the bodies both orders them and co-locates duplicates for deduplication.
        """
        page_keys = ["download_id", "page_offset"]
        sorted_pages = (
            self._page_bodies([day])
            .repartitionByRange(*page_keys)
            .dropDuplicates(page_keys)
            .sortWithinPartitions(*page_keys)
        )
        return _explode_records(sorted_pages).select(
            F.monotonically_increasing_id().alias("row_id"), *FEED_FIELDS
        )

    def _page_bodies(self, days: Sequence[date] | None) -> DataFrame:
        """Return the page bodies of finished downloads, including duplicate deliveries."""
        join_keys = [*DOWNLOAD_KEY, "page_offset", "response_id"]
        pages = self._offsets.filter(
            F.col("is_page") & F.col("is_whole") & (F.col("record_count") > 0)
        )
        bodies = (
            self._responses if days is None else filter_by_dates(self._responses, days)
        ).select(*join_keys, "body")
        return bodies.join(pages, join_keys, "left_semi")


def _aggregate_responses_by_offset(responses: DataFrame, page_size: int) -> DataFrame:
    """Return the attempt counts and the latest valid response for each offset.

    Each response also emits placeholders for offset 0 and the next offset. These get a row even if they have no
    response, so a download's end offset is a simple minimum and needs no window over the entire download.
    """
    deduplicated = responses.select(
        *DOWNLOAD_KEY, "page_offset", "response_id", "fetched_at", "record_count"
    ).distinct()
    offsets = F.array(
        "page_offset", F.lit(0), F.try_add("page_offset", F.lit(page_size))
    )
    exploded = deduplicated.select(
        "*", F.posexplode(offsets).alias("call_no", "called_offset")
    )
    is_response = F.col("call_no") == 0
    sort_key = F.when(
        is_response & F.col("record_count").isNotNull(),
        F.struct("fetched_at", "response_id"),
    )
    by_offset = exploded.groupBy(
        *DOWNLOAD_KEY, F.col("called_offset").alias("page_offset")
    ).agg(
        F.count_if(is_response).alias("attempts"),
        F.count_if(is_response & F.col("record_count").isNull()).alias("bad_responses"),
        F.max_by(F.struct("response_id", "record_count"), sort_key).alias("page"),
    )
    return by_offset.select(
        *DOWNLOAD_KEY, "page_offset", "attempts", "bad_responses", "page.*"
    )


def _explode_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with its zero-based ``position`` in the page."""
    page_keys = ["snapshot_date", "download_id", "page_offset"]
    records = _parse_records(_quote_numeric_codes(F.col("body")), list(FEED_FIELDS))
    exploded = pages.select(
        *page_keys, F.posexplode(records).alias("position", "record")
    )
    values = {
        column: F.col("record")[field] for column, (field, _) in FEED_FIELDS.items()
    }
    return exploded.select(*page_keys, "position", *alias_columns(values))


def _parse_records(body: Column, columns: Sequence[str]) -> Column:
    """Parse a page's ``value`` array. If any item is not an object, parse items individually and read it as nulls."""
    fields_ddl = ", ".join(": ".join(FEED_FIELDS[column]) for column in columns)
    parsed_records = parse_json(body, f"value array<struct<{fields_ddl}>>")["value"]
    raw_items = parse_json(body, "value array<string>")["value"]
    return F.coalesce(
        parsed_records,
        F.transform(raw_items, lambda item: parse_json(item, f"struct<{fields_ddl}>")),
    )


def _quote_numeric_codes(body: Column) -> Column:
    """Quote numeric codes in the JSON body. Spark would otherwise reformat ``74.2e1`` when converting it to a string."""
    code_field, _ = FEED_FIELDS["code"]
    return F.regexp_replace(
        body, rf'"{code_field}"\s*:\s*(-?\d[\d.eE+-]*)', f'"{code_field}":"$1"'
    )
