"""Extract stop records and dropdown codes from tables of HTML pages.

Each page is parsed once, before any shuffle. Deduplicating redelivered pages then shuffles only the few
extracted values, never the raw HTML.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from stopledger.functions import last_fallbacks as fallbacks
from stopledger.functions import let, loose_readings, markup, alias_columns
from stopledger.functions import page_tables as rules
from stopledger.functions.codes import CODE_WIDTH, has_code_format
from stopledger.functions.page_tables import LABELS, MAIN_FIELDS
from stopledger.functions.text import strip
from stopledger.functions.times import to_calendar_date
from stopledger.operators.filters import with_non_null_column
from stopledger.operators.snapshots import with_normalized_code

RECORD_COLUMNS = (*LABELS, "success", "error")
RECORD_SCHEMA = (
    "road_name string, bus_description string, bus_services string, mrt_lrt_station string, success boolean, "
    "error string"
)

# Possible names of the search form's stop code dropdown, in order of preference.
DROPDOWN_NAMES = ("bs_code", "bscode")

MAX_PAGES_PER_BATCH = 200


def extract_records(pages: DataFrame, last_fallbacks: bool = False) -> DataFrame:
    """Replace each page's ``html`` with the four extracted fields and ``success``.

    Road and description come from the result table, falling back to any other table. All four fields are null if
    ``error`` is set. With ``last_fallbacks``, last-resort rules fill null fields when road or description is missing.
    """
    steps = (
        _build_fallback_steps(pages.sparkSession.sparkContext) if last_fallbacks else ()
    )
    return reduce(DataFrame.withColumns, steps, _with_parsed_fields(pages)).drop(
        "tables", "result", "found"
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Return one record per ``page_id``, with its normalized code."""
    records = extract_records(pages.select("page_id", "code", "html", "error"))
    return (
        with_normalized_code(records)
        .select("page_id", "code", *RECORD_COLUMNS)
        .distinct()
    )


def extract_result_cells(pages: DataFrame) -> DataFrame:
    """Return the cells of each page's result table, with 1-based row and cell numbers."""
    tables = (
        with_non_null_column(_parse_result_tables(pages), "rows", F.col("result.rows"))
        .select("page_id", "rows")
        .distinct()
    )
    rows = tables.select("page_id", F.posexplode("rows").alias("row_index", "cells"))
    return rows.select(
        "page_id", "row_index", F.posexplode("cells").alias("cell_index", "cell")
    ).select(
        "page_id",
        (F.col("row_index") + 1).alias("row_no"),
        (F.col("cell_index") + 1).alias("cell_no"),
        "cell.is_header",
        F.col("cell.text").alias("cell_text"),
    )


def parse_header_records(pages: DataFrame) -> DataFrame:
    """Return the header-based record of each page whose result table has a row with a main field label."""
    parsed = with_non_null_column(
        _parse_result_tables(pages), "reading", F.col("result.readings.header")
    )
    return parsed.select("page_id", "reading.*").distinct()


def parse_label_records(pages: DataFrame) -> DataFrame:
    """Return the label-based record of each page whose result table yields a main field with that strategy."""
    parsed = with_non_null_column(
        _parse_result_tables(pages), "reading", F.col("result.readings.labels")
    )
    return parsed.select("page_id", "reading.*").where(_has_main_field()).distinct()


def recovered_records(pages: DataFrame) -> DataFrame:
    """Extract road and description from each fetched page, falling back to lenient strategies for missing values.

    ``road_name_from`` and ``bus_description_from`` record which strategy found each value: ``regular``, then
    ``neighbour`` (the cell after the label), ``header`` (the cell under it) and ``sibling`` (a later cell).
    """

    def coalesce_strategies(field: str) -> Column:
        fallback_values = {
            name: extract(F.col("rows"), field)
            for name, extract in loose_readings.EXTRACTION_STRATEGIES.items()
        }
        values_by_strategy = {"regular": F.col(field)} | fallback_values
        candidates = (
            F.when(
                value.isNotNull(),
                F.struct(value.alias(field), F.lit(name).alias(f"{field}_from")),
            )
            for name, value in values_by_strategy.items()
        )
        return F.coalesce(*candidates)

    fetched = with_normalized_code(
        pages.where(F.col("error").isNull()).select("page_id", "code", "html", "error")
    )
    flattened = _with_parsed_fields(fetched).withColumn(
        "rows", F.when(_is_missing_main_field(), F.flatten(F.col("tables.rows")))
    )
    with_candidate_rows = flattened.withColumn(
        "rows", loose_readings.get_candidate_rows(F.col("rows"))
    )
    extracted = with_candidate_rows.withColumns(
        {field: coalesce_strategies(field) for field in MAIN_FIELDS}
    )
    recovered = extracted.select(
        "page_id", "code", *(f"{field}.*" for field in MAIN_FIELDS)
    )
    return recovered.distinct().withColumn("success", _has_main_field())


def profile_layouts(pages: DataFrame) -> DataFrame:
    """Count pages and successful extractions by fetch date and by the rule that located the result table."""
    found_by = F.when(F.col("error").isNotNull(), "error").otherwise(
        F.coalesce("result.found_by", F.lit("none"))
    )
    with_fetch_date = pages.select(
        "page_id", to_calendar_date("fetched_at").alias("fetch_date"), "html", "error"
    )
    classified = (
        _with_parsed_fields(with_fetch_date)
        .select("page_id", "fetch_date", found_by.alias("found_by"), "success")
        .distinct()
    )
    counts = {"page_count": F.count("*"), "successes": F.count_if("success")}
    return classified.groupBy("fetch_date", "found_by").agg(*alias_columns(counts))


def extract_dropdowns(index_pages: DataFrame) -> DataFrame:
    """Return ``index_id`` and the ``options`` of each search form's code dropdown (null if there is no dropdown)."""

    def get_options(name: str) -> Column:
        return F.get(F.filter("selects", lambda select: select["name"] == name), 0)[
            "options"
        ]

    scanned = _scan_pages(
        index_pages.select("index_id", "html"),
        markup.scan_dropdowns,
        "selects",
        markup.DROPDOWNS_TYPE,
    )
    return scanned.select(
        "index_id", F.coalesce(*map(get_options, DROPDOWN_NAMES)).alias("options")
    )


def explode_dropdown_options(
    dropdowns: DataFrame, code_width: int = CODE_WIDTH
) -> DataFrame:
    """Explode the output of ``extract_dropdowns``, adding each option's position and whether it has the code format."""
    options = dropdowns.select(
        "index_id", F.posexplode("options").alias("option_index", "value")
    )
    return options.select(
        "index_id",
        (F.col("option_index") + 1).alias("position"),
        strip("value").alias("option_value"),
        has_code_format(strip("value"), code_width).alias("accepted"),
    )


def repartition_for_parsing(pages: DataFrame, source_table: DataFrame) -> DataFrame:
    """Repartition the pages if their compressed source table has fewer input splits than there are cores."""
    cores = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(cores)
        if source_table.rdd.getNumPartitions() < cores
        else pages
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice Arrow batches to limit how many pages a task holds as Python objects at once."""
    for batch in batches:
        yield from (
            batch.slice(start, MAX_PAGES_PER_BATCH)
            for start in range(0, len(batch), MAX_PAGES_PER_BATCH)
        )


def _with_parsed_fields(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``tables``, the ``result`` table and the record fields. Spark prunes unused columns."""
    masked = pages.withColumn("html", F.when(F.col("error").isNull(), F.col("html")))
    scanned = _scan_pages(
        masked,
        partial(markup.scan_tables, marker=rules.RESULT_MARKER),
        "tables",
        markup.TABLES_TYPE,
    )
    return reduce(
        DataFrame.withColumns,
        _build_parsing_steps(pages.sparkSession.sparkContext),
        scanned,
    )


@lru_cache(maxsize=1)
def _build_parsing_steps(_context: SparkContext) -> tuple[dict[str, Column], ...]:
    """Build the parsing expressions once per context: this takes over 1,000 JVM calls and every lookup wave needs them."""
    return (
        {"tables": F.transform("tables", rules.with_readings)},
        {"result": rules.result_table(F.col("tables"))},
        rules.extract_record_fields(F.col("result"), F.col("tables")),
        {"success": _has_main_field()},
    )


@lru_cache(maxsize=1)
def _build_fallback_steps(_context: SparkContext) -> tuple[dict[str, Column], ...]:
    fallback_fields = let(fallbacks.page_rows(F.col("tables")), fallbacks.found_in)
    return (
        {"found": F.when(_is_missing_main_field(), fallback_fields)},
        {
            field: F.coalesce(field, f"found.{field}")
            for field in (*MAIN_FIELDS, "bus_services")
        },
        {"success": _has_main_field()},
    )


def _parse_result_tables(pages: DataFrame) -> DataFrame:
    return _with_parsed_fields(pages.select("page_id", "html", "error")).select(
        "page_id", "result"
    )


def _has_main_field() -> Column:
    return F.coalesce(*MAIN_FIELDS).isNotNull()


def _is_missing_main_field() -> Column:
    return F.col("road_name").isNull() | F.col("bus_description").isNull()


def _scan_pages(
    pages: DataFrame, scan_page: Callable[[str], list], column: str, column_type: str
) -> DataFrame:
    """Replace ``html`` with the output of ``scan_page``. Null HTML is treated as empty and invalid UTF-8 is replaced."""
    data_type = DataType.fromDDL(column_type)
    arrow_type = to_arrow_type(data_type)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            parsed = [
                scan_page((html or b"").decode(errors="replace"))
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                column, pa.array(parsed, arrow_type)
            )

    schema = StructType([*pages.drop("html").schema, StructField(column, data_type)])
    return pages.withColumn("html", F.col("html").cast("binary")).mapInArrow(
        scan_batches, schema
    )
