"""Tests for parsing HTML page layouts. All pages are synthetic, including the malformed ones."""

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stopledger.functions import markup
from stopledger.functions.page_tables import LABELS
from stopledger.operators import extraction
from stopledger.plans import pages
from stopledger.sources.tables import read_table
from tests.support import create_df, read_csv_folder, collect_sorted_rows, write_tables

ROAD = "Road Name"
STOP = "Bus Stop Description"
SERVICES = "Bus Services"
SEARCH_RESULT_HEADING = "<h3>Searched <b>Result</b> for Bus Stop Code 7</h3>"


def table(*rows, style=""):
    body = "".join(f"<tr><td>{'</td><td>'.join(row)}</td></tr>" for row in rows)
    return f"<table {style}>{body}</table>"


REGULAR_LAYOUTS = {
    "first data row": (
        table([ROAD, STOP], ["Mill Rd", "Mill"], ["x", "y"]),
        ("Mill Rd", "Mill"),
    ),
    "legend before the marker": (
        table([ROAD], ["(road)"]) + SEARCH_RESULT_HEADING + table([ROAD], ["Mill Rd"]),
        ("Mill Rd", None),
    ),
    "labels beside values": (
        table([ROAD, "Mill Rd"], [STOP, "Old"], [STOP, "Mill"]),
        ("Mill Rd", "Mill"),
    ),
    "short data row": (table([ROAD, STOP], ["Mill Rd"]), ("Mill Rd", None)),
    "label as value": (table([ROAD, STOP], [SERVICES, "Mill"]), (None, "Mill")),
    "two tables": (
        table([ROAD], ["Mill Rd"], style="class=tbl") + table([STOP, "Mill"]),
        ("Mill Rd", "Mill"),
    ),
    "nested in a layout": (
        table(["Menu", table([STOP], ["Caf&eacute;&nbsp;"])], style="width=100%"),
        (None, "Café"),
    ),
    "only in a script": (
        f"<script>x = '{table([ROAD], ['Mill Rd'])}'</script>",
        (None, None),
    ),
    "no end tags": (
        f"<table><tr><th>{ROAD}<th>{STOP}<tr><td>Mill Rd<td>Mill",
        ("Mill Rd", "Mill"),
    ),
    "stray end tags": (
        f"</table></tr></td>{table([STOP, 'Mill'])}</table>",
        (None, "Mill"),
    ),
    "overlong entities": (
        table([STOP, f"&#{'0' * 5000}77;ill&#{'9' * 5000};"]),
        (None, "Mill\ufffd"),
    ),
    "no page": (None, (None, None)),
}
IRREGULAR_LAYOUTS = {
    "label in mid-row": (
        table(["1", ROAD, "Mill Rd", STOP, "Mill"]),
        ("Mill Rd", "neighbour", "Mill", "neighbour"),
    ),
    "detached header": (
        table([ROAD, STOP]) + table(["Mill Rd", "Mill"]),
        ("Mill Rd", "header", "Mill", "header"),
    ),
    "caption above the header": (
        table([f"Search by {ROAD}"], ["", ""], [ROAD, STOP], ["Mill Rd", "Mill"]),
        ("Mill Rd", "header", "Mill", "header"),
    ),
    "spacer cells": (
        table(["1", STOP, ":", "", "Mill"]),
        (None, None, "Mill", "sibling"),
    ),
    "label without a value": (
        table(["1", ROAD, "", f"{STOP}:", "Mill"]),
        (None, None, "Mill", "neighbour"),
    ),
    "regular": (
        table([ROAD, STOP], ["Mill Rd", "Mill"]),
        ("Mill Rd", "regular", "Mill", "regular"),
    ),
    "label leaked into the data": (
        table([ROAD, STOP, SERVICES], ["Mill Rd", STOP, "7"], ["Quay St", "Pier", "8"]),
        ("Mill Rd", "regular", None, None),
    ),
    "header without data": (
        table(["No.", f"{STOP}:", f"{ROAD}:"]),
        (None, None, None, None),
    ),
}


def extract_by_layout(spark, extract, layouts, *columns):
    rows = [
        (page_id, "7", html, None) for page_id, (html, _) in enumerate(layouts.values())
    ]
    extracted_df = extract(
        create_df(
            spark, rows + rows, "page_id bigint, code string, html string, error string"
        )
    )
    return dict(
        zip(
            layouts,
            (row[1:] for row in collect_sorted_rows(extracted_df, "page_id", *columns)),
            strict=True,
        )
    )


def test_regular_layouts(spark):
    actual = extract_by_layout(
        spark, extraction.page_records, REGULAR_LAYOUTS, "road_name", "bus_description"
    )
    assert actual == {layout: values for layout, (_, values) in REGULAR_LAYOUTS.items()}


def test_irregular_layouts(spark):
    columns = ("road_name", "road_name_from", "bus_description", "bus_description_from")
    actual = extract_by_layout(
        spark, extraction.recovered_records, IRREGULAR_LAYOUTS, *columns
    )
    assert actual == {
        layout: values for layout, (_, values) in IRREGULAR_LAYOUTS.items()
    }


def test_final_fallbacks_fill_only_missing_fields_in_start_tag_order(spark):
    nested_table = table(["x", ROAD, "Inner Rd"])
    layouts = {
        "label in mid-row": (
            table(["1", ROAD, "Mill Rd", STOP, "Mill"]),
            ("Mill Rd", "Mill", None),
        ),
        "detached header": (
            table([ROAD, STOP, SERVICES]) + table(["Mill Rd", "Mill", "<a>7</a>"]),
            ("Mill Rd", "Mill", "7"),
        ),
        "header given twice": (
            table([ROAD], [ROAD], ["Mill Rd"]),
            ("Mill Rd", None, None),
        ),
        "empty row under the header": (
            table([ROAD]) + "<table><tr></tr><tr><td>Mill Rd",
            (None, None, None),
        ),
        "first label ends its row": (
            table(["x", ROAD], ["", ""]) + table(["1", ROAD, "Mill Rd"]),
            ("Mill Rd", None, None),
        ),
        "header cell as a spacer": (
            f"<table><tr><td>1<td>{STOP}<th><td>Mill",
            (None, "Mill", None),
        ),
        "nested cell comes first": (
            table([nested_table, ROAD, "Outer Rd"]),
            ("Inner Rd", None, None),
        ),
        "complete record": (
            table([ROAD, STOP], ["A", "B"], [ROAD, SERVICES], ["C", "7"]),
            ("A", "B", None),
        ),
    }
    actual = extract_by_layout(
        spark,
        lambda pages_df: extraction.extract_records(pages_df, True).distinct(),
        layouts,
        *list(LABELS)[:3],
    )
    assert actual == {layout: values for layout, (_, values) in layouts.items()}


def test_fallback_extraction_never_overrides_regular_values(spark, awkward_dir):
    columns = ("page_id", "road_name", "bus_description")
    regular_rows = collect_sorted_rows(
        pages.extract_stop_records(spark, awkward_dir).filter("error IS NULL"), *columns
    )
    recovered_rows = collect_sorted_rows(
        pages.extract_irregular_pages(spark, awkward_dir), *columns
    )
    for regular_row, recovered_row in zip(regular_rows, recovered_rows, strict=True):
        assert all(
            regular in (None, recovered)
            for regular, recovered in zip(regular_row, recovered_row)
        )


def extract_main_fields(extract, pages_df):
    return collect_sorted_rows(
        extract(pages_df.filter("error IS NULL")),
        "page_id",
        "road_name",
        "bus_description",
    )


def test_sample_pages_parse_identically_without_end_tags(spark, small_dir):
    sample_df = read_table(spark, small_dir, "stop_pages")
    malformed_df = sample_df.withColumn(
        "html", F.regexp_replace("html", "</t[dhr]>", "")
    )
    assert extract_main_fields(
        extraction.recovered_records, malformed_df
    ) == extract_main_fields(extraction.page_records, sample_df)


def test_fallback_extraction_recovers_values_under_detached_header(spark, small_dir):
    sample_df = read_table(spark, small_dir, "stop_pages")
    malformed_df = sample_df.withColumn(
        "html", F.regexp_replace("html", "</th></tr>", "$0</table><table>")
    )
    original_rows, regular_rows = (
        extract_main_fields(extraction.page_records, pages_df)
        for pages_df in (sample_df, malformed_df)
    )
    expected = [
        tuple(value or original for value, original in zip(*rows))
        for rows in zip(regular_rows, original_rows)
    ]
    assert (
        regular_rows
        != expected
        == extract_main_fields(extraction.recovered_records, malformed_df)
    )


def test_nested_service_elements_are_not_duplicated(spark):
    html = table(
        [ROAD, SERVICES],
        ["Mill Rd", "<div><a>7</a></div><div><a> 7e</a></div><span></span>"],
    )
    assert extract_by_layout(
        spark, extraction.page_records, {"page": (html, None)}, "bus_services"
    ) == {"page": ("7, 7e",)}


def test_invalid_utf8_page_does_not_fail_job(spark):
    html = table([STOP, "Café"]).encode("latin-1")
    binary_df = create_df(
        spark, [(1, "7", html)], "page_id bigint, code string, html binary"
    )
    pages_df = binary_df.selectExpr(
        "page_id",
        "code",
        "CAST(html AS string) AS html",
        "CAST(NULL AS string) AS error",
    )
    assert collect_sorted_rows(
        extraction.page_records(pages_df), "bus_description"
    ) == [("Caf\ufffd",)]


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script>", "<table>", "<", "&", "<td>x"]
)
def test_scanning_pathological_markup_takes_linear_time(piece):
    start_time = time.monotonic()
    markup.scan_tables("<table>" + piece * 100_000, "marker")
    assert time.monotonic() - start_time < 5


def test_extracts_stop_codes_and_reports_pages_without_dropdown(spark, tmp_path, out):
    options = "".join(
        f"<option value='{value}'>"
        for value in ["", " 00742 ", "742", "123456", "00742"]
    )
    forms = [f"<select name=bscode>{options}</select>", "<input name=bscode>", None]
    rows = [
        {"index_id": index_id, "fetched_at": datetime(2024, 1, 1), "html": html}
        for index_id, html in enumerate(forms)
    ]
    data_dir = write_tables(tmp_path, index_pages=rows)
    pages.extract_stop_codes(spark, data_dir, output_dir=out)
    assert read_csv_folder(f"{out}/stop_codes") == [{"code": "00742"}] * 2
    assert sorted(
        row["index_id"]
        for row in read_csv_folder(f"{out}/reports/pages_without_dropdown")
    ) == ["1", "2"]
    assert collect_sorted_rows(
        pages.extract_stop_codes(spark, data_dir, code_width=6).filter("accepted"),
        "position",
    ) == [(4,)]


def test_archive_keeps_latest_page_across_loads(spark, tmp_path, out):
    def load_batch(name, *fetches):
        columns = ("page_id", "code", "fetched_at", "html", "error")
        data_dir = write_tables(
            tmp_path / name, stop_pages=[dict(zip(columns, fetch)) for fetch in fetches]
        )
        return collect_sorted_rows(
            pages.archive_pages(spark, data_dir, output_dir=out),
            "code",
            "page_id",
            "html_bytes",
        )

    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 2, 1)
    load_batch(
        "first", (1, "1", later, "é"), (2, "2", None, "old"), (3, "3", earlier, "kept")
    )
    second_batch = [
        (4, "1", earlier, "older"),
        (5, "2", earlier, "newer"),
        (6, "3", later, "x", "Timeout"),
        (7, "4", None, ""),
    ]
    expected = [("00001", 1, 2), ("00002", 5, 5), ("00003", 3, 4), ("00004", 7, 0)]
    assert load_batch("second", *second_batch) == expected
    assert load_batch("again", *second_batch) == expected
