"""Slow, pure Python reference implementations of logic that SQL can't express, using standard library parsers."""

import csv
import io
import json
import re
from dataclasses import dataclass, field
from datetime import datetime
from html.parser import HTMLParser
from itertools import takewhile

from tests.support import read_table_rows

WHITESPACE = "".join(
    chr(code_point)
    for code_point in range(0x3001)
    if chr(code_point).isspace() and not 0x1C <= code_point <= 0x1F
)
DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
LABELS = {
    "road_name": "Road Name",
    "bus_description": "Bus Stop Description",
    "bus_services": "Bus Services",
    "mrt_lrt_station": "MRT/LRT Station",
}
MAIN_FIELDS = ("road_name", "bus_description")
DETAIL_FIELDS = ("name", "street", "lat", "lon")
NOT_FOUND_RECORD = dict.fromkeys(LABELS) | {"success": False, "error": None}


def strip(text):
    return text and text.strip(WHITESPACE)


def parse_number(text):
    return (
        float(strip(text)) if text and DECIMAL_PATTERN.fullmatch(strip(text)) else None
    )


def normal(code):
    value = parse_number(code)
    return f"{int(value):05d}" if value is not None and abs(value) < 2**63 else None


def get_last_row_by_code(rows):
    return {normal(row["code"]): row for row in rows if normal(row["code"])}


def deduplicate_and_sort_by_time(rows, time_column, id_column):
    rows_by_id = {row[id_column]: row for row in rows}
    return sorted(
        rows_by_id.values(),
        key=lambda row: (row[time_column] or datetime.min, row[id_column]),
    )


def load_listings(data_dir):
    """Return snapshot rows grouped by ascending date, with each group ordered by ``row_id``."""
    rows_by_date = {}
    for row in sorted(
        read_table_rows(data_dir, "stop_snapshots"),
        key=lambda row: (row["snapshot_date"], row["row_id"]),
    ):
        rows_by_date.setdefault(row["snapshot_date"], []).append(row)
    return rows_by_date


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    text_before: str = ""
    children: list = field(default_factory=list)

    def find(self, *tags, within_tables=False):
        for child in self.children:
            if isinstance(child, Element):
                if child.tag in tags:
                    yield child
                if within_tables or child.tag != "table":
                    yield from child.find(*tags, within_tables=within_tables)

    def raw_text(self):
        non_table_children = (
            child for child in self.children if getattr(child, "tag", None) != "table"
        )
        return "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in non_table_children
        )

    @property
    def text(self):
        return strip(self.raw_text())

    @property
    def rows(self):
        return [list(row.find("td", "th")) for row in self.find("tr")]


class Page(HTMLParser):
    """An HTML page parsed into an element tree."""

    def __init__(self, html):
        super().__init__()
        self.open, self.all_text = [Element("root")], ""
        self.feed(html or "")
        self.close()
        self.tables = list(self.open[0].find("table", within_tables=True))

    def handle_starttag(self, tag, attrs):
        for tag_to_close in {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}.get(
            tag, ()
        ):
            if tag_to_close in takewhile(
                "table".__ne__, (element.tag for element in reversed(self.open))
            ):
                self.handle_endtag(tag_to_close)
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.all_text
        )
        self.open[-1].children.append(element)
        self.open.append(element)

    def handle_endtag(self, tag):
        if tag in (element.tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag != "script":
            self.open[-1].children.append(data)
            self.all_text += data

    def result_table(self):
        tables_by_style = {
            "maintable": [
                t
                for t in self.tables
                if "maintable" in t.attributes.get("class", "").split()
            ],
            "tbl": [
                t for t in self.tables if "tbl" in t.attributes.get("class", "").split()
            ],
            "width": [t for t in self.tables if t.attributes.get("width") == "100%"],
        }
        candidates = next(
            (
                [(style, t) for t in tables]
                for style, tables in tables_by_style.items()
                if tables
            ),
            [],
        )
        candidates += [
            ("marker", t)
            for t in self.tables
            if "Searched Result for Bus Stop Code" in t.text_before
        ]
        candidates = [
            (rule, t) for rule, t in candidates if any(map(has_main_label, t.rows))
        ]
        candidates += [
            ("shape", t)
            for t in self.tables
            if len(t.rows) >= 2 and len(t.rows[0]) >= 2
        ]
        return candidates[0] if candidates else ("none", Element("table"))

    def options(self):
        selects = list(self.open[0].find("select", within_tables=True))
        matches = [
            select
            for name in ("bs_code", "bscode")
            for select in selects
            if select.attributes.get("name") == name
        ]
        return (
            [
                strip(option.attributes.get("value", ""))
                for option in matches[0].find("option")
            ]
            if matches
            else None
        )


def has_main_label(row):
    return any(LABELS[name] in cell.text for cell in row for name in MAIN_FIELDS)


def nullify_labels(values):
    return {
        name: None if value in ("", *LABELS.values()) else value
        for name, value in values.items()
    }


def extract_header_pairs(header, data_row):
    for header_cell, cell in zip(
        header, [cell for cell in data_row if cell.tag == "td"]
    ):
        name = next(
            (name for name, label in LABELS.items() if label in header_cell.text), None
        )
        items = [item.text for item in cell.find("span", "a", "div")]
        if name == "bus_services" and items:
            yield name, ", ".join(dict.fromkeys(filter(None, items)))
        elif name:
            yield name, cell.text


def header_reading(table):
    rows = table.rows
    for header, data_row in zip(rows, [*rows[1:], []]):
        if has_main_label(header):
            return nullify_labels(
                dict.fromkeys(LABELS) | dict(extract_header_pairs(header, data_row))
            )
    return None


def label_reading(table):
    multi_cell_rows = [row for row in table.rows if len(row) >= 2]
    values = {
        name: row[1].text
        for row in multi_cell_rows
        for name in MAIN_FIELDS
        if LABELS[name] in row[0].text
    }
    return nullify_labels(dict.fromkeys(MAIN_FIELDS) | values)


def parse_record(fetch):
    if fetch["error"] is not None:
        return NOT_FOUND_RECORD | {"error": fetch["error"]}
    page = Page(fetch["html"])
    _, result_table = page.result_table()
    candidates = [
        parse(table) or {}
        for table in [result_table, *page.tables]
        for parse in (header_reading, label_reading)
    ]
    main_values = {
        name: next(
            (candidate[name] for candidate in candidates if candidate.get(name)), None
        )
        for name in MAIN_FIELDS
    }
    return (
        NOT_FOUND_RECORD
        | candidates[0]
        | main_values
        | {"success": any(main_values.values())}
    )


def parse_record_with_fallbacks(html):
    record = parse_record({"error": None, "html": html})
    root = Page(html).open[0]
    if all(record[name] for name in MAIN_FIELDS):
        return record
    rows = [list(row.find("td", "th")) for row in root.find("tr", within_tables=True)]
    siblings = {
        id(cell): (row[:index], row[index + 1 :])
        for row in rows
        for index, cell in enumerate(row)
    }
    cells = [
        (cell, *siblings[id(cell)])
        for cell in root.find("td", "th", within_tables=True)
    ]
    pairs = [
        pair
        for header, data_row in zip(rows, rows[1:])
        if has_main_label(header)
        for pair in extract_header_pairs(header, data_row)
    ]
    candidates = [record, {}, dict(pairs), {}]
    for name in MAIN_FIELDS:
        label = LABELS[name]
        candidates[1][name] = next(
            (
                after[0].text if after else None
                for cell, _, after in cells
                if label in cell.text
            ),
            None,
        )
        cells_after_label = (
            cell
            for cell, before, _ in cells
            if any(sibling.tag == "td" and label in sibling.text for sibling in before)
        )
        candidates[3][name] = next(
            (cell.text for cell in cells_after_label if cell.tag == "td"), None
        )
    coalesced = {
        name: next(
            filter(
                None, (nullify_labels(candidate).get(name) for candidate in candidates)
            ),
            None,
        )
        for name in (*MAIN_FIELDS, "bus_services")
    }
    return (
        record | coalesced | {"success": any(coalesced[name] for name in MAIN_FIELDS)}
    )


def load_fetches(data_dir):
    return deduplicate_and_sort_by_time(
        read_table_rows(data_dir, "stop_pages"), "fetched_at", "page_id"
    )


def build_site_lookup(data_dir):
    """Return a function that maps a normalized code to the record parsed from its latest fetch."""
    latest_fetches = get_last_row_by_code(load_fetches(data_dir))
    return lambda code: (
        parse_record(latest_fetches[code])
        if code in latest_fetches
        else NOT_FOUND_RECORD
    )


def load_dropdown_options(data_dir):
    return {
        page["index_id"]: Page(page["html"]).options()
        for page in read_table_rows(data_dir, "index_pages")
    }


def csv_files(data_dir, name_format):
    """Yield the path, file name timestamp, header and records of each file whose name matches ``name_format``."""
    for file in read_table_rows(data_dir, "csv_files"):
        name = file["file_path"].rpartition("/")[2]
        try:
            name_timestamp = datetime.strptime(name, name_format)
        except ValueError:
            continue
        if name_timestamp.strftime(name_format) == name:
            header, *records = parse_csv_records(file["content"])
            yield file["file_path"], name_timestamp, header, records


def parse_csv_records(content):
    text = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    return [record for record in csv.reader(text) if record] or [[]]


def run_files(data_dir, name_pattern):
    """Yield run files whose name matches ``name_pattern``, oldest first, adding any named groups such as ``code``."""
    for file in deduplicate_and_sort_by_time(
        read_table_rows(data_dir, "run_files"), "modified_at", "file_path"
    ):
        if match := re.fullmatch(
            name_pattern, file["file_path"].rpartition("/")[2], re.ASCII | re.DOTALL
        ):
            yield file | match.groupdict()


def parse_saved_time(text):
    try:
        return datetime.fromisoformat(
            re.fullmatch(r"[-\d]{10}T[:\d]{8}(\.\d{1,6})?", text or "", re.ASCII)[0]
        )
    except (TypeError, ValueError):
        return None


def saved_results(file):
    header, *records = parse_csv_records(file["content"])
    for line_no, record in enumerate(records, 1):
        if "code" in header and len(record) == len(header):
            values = NOT_FOUND_RECORD | {
                column: record[header.index(column)] or None for column in header
            }
            typed_values = {
                "success": {"True": True, "False": False}.get(values["success"]),
                "looked_up_at": parse_saved_time(values.get("timestamp")),
            }
            yield values | typed_values | {
                "file_path": file["file_path"],
                "run_id": file["run_id"],
                "line_no": line_no,
            }


def parse_remaining_codes(body):
    """Return the ``remaining`` codes from a JSON progress file, parsing numbers as strings."""
    try:
        state = json.loads(body or "", parse_int=str, parse_float=str)
    except ValueError:
        return []
    remaining = state.get("remaining") if isinstance(state, dict) else None
    return remaining if isinstance(remaining, list) else []
