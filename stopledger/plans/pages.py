"""Jobs that extract data from stored HTML pages without refetching them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.functions.codes import CODE_WIDTH
from stopledger.operators import extraction
from stopledger.operators.ranking import get_latest_per_key
from stopledger.operators.snapshots import filter_valid_codes
from stopledger.sinks.files import export, save
from stopledger.sinks.keyed import KeyedTable
from stopledger.sources.site import PAGE_ORDER
from stopledger.sources.tables import read_table
from stopledger.workspace import resolve_output_folder, stage

ARCHIVE_FIELDS = "code string, page_id bigint, fetched_at timestamp_ntz, html string"


def extract_stop_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one stop record per stored page, regardless of layout. Failed and unparseable pages yield empty fields."""
    records = extraction.page_records(_read_pages(spark, data_dir))
    return save(records, f"{resolve_output_folder(spark, output_dir)}/stop_records")


def extract_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each page's result table, ignoring menus and legends."""
    return extraction.extract_result_cells(_read_pages(spark, data_dir))


def extract_header_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a record from each result table that has a header row."""
    return extraction.parse_header_records(_read_pages(spark, data_dir))


def extract_label_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a record from each result table laid out as label-value pairs."""
    return extraction.parse_label_records(_read_pages(spark, data_dir))


def extract_irregular_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract road and description even from irregular or malformed pages, with the strategy that matched each."""
    return extraction.recovered_records(_read_pages(spark, data_dir))


def page_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor layout drift: report which rule matches the result table each day, and how often parsing succeeds."""
    return extraction.profile_layouts(_read_pages(spark, data_dir))


def extract_stop_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    code_width: int = CODE_WIDTH,
) -> DataFrame:
    """Return the dropdown options of the search forms, and export the valid stop codes as a CSV key list.

    Pages without a dropdown are written to the ``pages_without_dropdown`` report.
    """
    folder = resolve_output_folder(spark, output_dir)
    dropdowns = stage(
        extraction.extract_dropdowns(
            read_table(spark, data_dir, "index_pages")
        ).distinct()
    )
    pages_without_dropdown = dropdowns.filter(F.col("options").isNull()).select(
        "index_id"
    )
    export(
        pages_without_dropdown.hint("rebalance"),
        f"{folder}/reports/pages_without_dropdown",
        "csv",
    )
    options = extraction.explode_dropdown_options(dropdowns, code_width)
    export(
        options.filter("accepted").select(F.col("option_value").alias("code")),
        f"{folder}/stop_codes",
        "csv",
    )
    return options


def archive_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each stop's latest fetched page into the archive, and return metadata for all archived pages.

    A failed fetch or an older page never overwrites an archived page. ``fetches`` is the number of successfully
    fetched pages for the code in ``stop_pages``.
    """
    is_successful_fetch = F.col("html").isNotNull() & F.col("error").isNull()
    pages = filter_valid_codes(
        read_table(spark, data_dir, "stop_pages").filter(is_successful_fetch)
    )
    latest_pages = get_latest_per_key(
        pages, ["code"], PAGE_ORDER, ["page_id", "fetched_at", "html"]
    )
    archive = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/page_archive",
        ARCHIVE_FIELDS,
        ["code"],
    )
    archive.upsert_newer(latest_pages, PAGE_ORDER)
    page_metadata = archive.read().select(
        "code",
        "page_id",
        "fetched_at",
        F.octet_length("html").cast("bigint").alias("html_bytes"),
        F.sha2("html", 256).alias("html_sha256"),
    )
    fetch_counts = pages.groupBy("code").agg(
        F.count_distinct("page_id").alias("fetches")
    )
    return page_metadata.join(fetch_counts, "code", "left").fillna({"fetches": 0})


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "stop_pages")
    return extraction.repartition_for_parsing(pages, pages)
